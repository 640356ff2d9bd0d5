-- uses: series_events
SELECT patient_id, series_id, dose_date, dose_rank, vaccine_id, age_days, gap_days, records
FROM (
    SELECT patient_id, series_id, event_date AS dose_date,
           row_number() OVER in_order::INT AS dose_rank,
           (event_date - date_of_birth)::INT AS age_days,
           (event_date - lag(event_date) OVER in_order)::INT AS gap_days,
           count(*) AS records
    FROM series_events JOIN cohort_patients USING (patient_id)
    WHERE event_type = 'Administration' AND incorrect_vaccine = 'No'
      AND event_date BETWEEN date_of_birth AND DATE '2024-01-31'
    GROUP BY patient_id, series_id, event_date, date_of_birth
    WINDOW in_order AS (PARTITION BY patient_id, series_id ORDER BY event_date)
)
JOIN series_rules USING (series_id)
WHERE dose_position = least(dose_rank, series_length)
