-- uses: series_status_report
SELECT patient_id, series_id,
       if(missed_reason IS NULL, vaccination_status, 'Missed') AS vaccination_status,
       closes_on, missed_reason,
       if(missed_reason IS NOT NULL AND closes_on < DATE '2024-01-31', DATE '2024-01-31' - closes_on, NULL)::INT
           AS days_overdue
FROM (
    SELECT patient_id, series_id, vaccination_status, date_of_birth + closes_days AS closes_on,
           CASE WHEN vaccination_status = 'Missed' THEN 'unfinished'
                WHEN vaccination_status = 'Eligible and Due' AND closes_on < DATE '2024-01-31' THEN 'never_started'
           END AS missed_reason
    FROM series_status_report
    JOIN cohort_patients USING (patient_id)
    JOIN (SELECT DISTINCT series_id, closes_days FROM series_rules) USING (series_id)
)
