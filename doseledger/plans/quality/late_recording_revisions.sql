-- uses: dose_history
WITH known AS (
    SELECT d.dose_date, min(o.recorded_at AT TIME ZONE 'UTC') AS known_at
    FROM dose_history d
    JOIN series_events e ON e.patient_id = d.patient_id AND e.series_id = d.series_id AND e.event_date = d.dose_date
    JOIN observation o USING (observation_id)
    WHERE e.event_type = 'Administration' AND e.incorrect_vaccine = 'No'
    GROUP BY d.patient_id, d.series_id, d.dose_date
)
SELECT *,
       sum(doses_added) OVER (PARTITION BY month_start ORDER BY months_late)::BIGINT AS doses_known,
       doses_known / sum(doses_added) OVER (PARTITION BY month_start) AS share_known
FROM (
    SELECT date_trunc('month', dose_date)::DATE AS month_start,
           greatest(date_diff('month', dose_date, known_at::DATE), 0)::INT AS months_late,
           count(*) AS doses_added
    FROM known
    GROUP BY ALL
)
