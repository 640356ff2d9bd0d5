-- uses: dose_history
SELECT r.*, min(d.dose_date) AS accepted_date, (min(d.dose_date) - r.last_refused_date)::INT AS days_to_accept
FROM (
    SELECT patient_id, series_id, min(event_date) AS first_refused_date, max(event_date) AS last_refused_date,
           count(DISTINCT event_date)::INT AS refusal_days
    FROM series_events
    WHERE event_type = 'Declined' AND event_date <= DATE '2024-01-31'
    GROUP BY ALL
) r
LEFT JOIN dose_history d
    ON d.patient_id = r.patient_id AND d.series_id = r.series_id AND d.dose_date > r.last_refused_date
GROUP BY r.patient_id, r.series_id, r.first_refused_date, r.last_refused_date, r.refusal_days
