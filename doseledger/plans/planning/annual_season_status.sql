-- uses: series_events
WITH seasons AS (
    SELECT season::INT AS season, make_date(season, 9, 1) AS first_day,
           least(make_date(season + 1, 8, 31), DATE '2024-01-31') AS last_day
    FROM range(1900, 2024) years(season)
)
SELECT p.patient_id, r.vaccine_id, s.season,
       CASE WHEN bool_or(e.event_type = 'Contraindicated') THEN 'Contraindicated'
            WHEN bool_or(e.event_type = 'Declined') THEN 'Declined'
            WHEN bool_or(e.incorrect_vaccine = 'Yes') THEN 'Incomplete Course'
            WHEN bool_or(e.event_type = 'Administration') THEN 'Completed'
            WHEN s.season = 2023 THEN 'Eligible and Due'
            ELSE 'Missed' END AS season_status,
       max(e.event_date) FILTER (e.event_type = 'Administration' AND e.incorrect_vaccine = 'No') AS date_vaccinated
FROM cohort_patients p
JOIN series_rules r ON r.dose_number = 'Annual'
JOIN seasons s
    ON greatest(s.first_day, p.date_of_birth + r.eligible_age_from_days)
       <= least(s.last_day, p.date_of_birth + r.maximum_age_days)
LEFT JOIN series_events e
    ON e.patient_id = p.patient_id AND e.series_id = r.series_id AND e.event_date BETWEEN s.first_day AND s.last_day
GROUP BY p.patient_id, r.vaccine_id, s.season
