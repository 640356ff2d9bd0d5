-- uses: series_status_report
WITH known_then AS (
    FROM series_events
    WHERE observation_id IN (
        SELECT observation_id FROM observation WHERE recorded_at < TIMESTAMPTZ '2023-02-01 00:00:00+00'
    )
),
replayed AS (
    SELECT series_id,
           CASE WHEN DATE '2023-01-31' - date_of_birth < opens_days THEN NULL
                WHEN bool_or(event_type = 'Contraindicated') THEN 'Contraindicated'
                WHEN bool_or(event_type = 'Declined') THEN 'Declined'
                WHEN bool_or(incorrect_vaccine = 'Yes') THEN 'Incomplete Course'
                WHEN count(observation_id) = 0 THEN 'Eligible and Due'
                WHEN count(observation_id) < required_doses THEN 'Missed'
                ELSE 'Completed' END AS status_then,
           vaccination_status AS status_now
    FROM series_status_report
    JOIN cohort_patients USING (patient_id)
    JOIN (SELECT DISTINCT series_id, opens_days, required_doses FROM series_rules) USING (series_id)
    LEFT JOIN known_then USING (patient_id, series_id)
    GROUP BY patient_id, series_id, date_of_birth, opens_days, required_doses, vaccination_status
)
SELECT *, count(*) AS patients FROM replayed GROUP BY ALL
