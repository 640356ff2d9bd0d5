-- uses: dose_history
SELECT patient_id, series_id, dose_date, event_date AS contraindicated_date, observation_id AS contraindication_id,
       (dose_date - event_date)::INT AS days_since
FROM dose_history JOIN series_events USING (patient_id, series_id)
WHERE event_type = 'Contraindicated' AND event_date <= dose_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id, series_id, dose_date ORDER BY event_date DESC, observation_id DESC
)
