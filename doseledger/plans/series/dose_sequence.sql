-- uses: series_events
SELECT observation_id, series_id, patient_id, event_type, event_date, dose_rank, vaccine_id, dose_number
FROM (
    SELECT *, if(given, row_number() OVER in_order, NULL)::INT AS dose_rank
    FROM (SELECT *, event_type = 'Administration' AND incorrect_vaccine = 'No' AS given FROM series_events)
    WINDOW in_order AS (
        PARTITION BY patient_id, series_id, given ORDER BY event_date NULLS LAST, code_used, observation_id
    )
)
JOIN series_rules USING (series_id)
WHERE dose_position = least(coalesce(dose_rank, 1), series_length)
