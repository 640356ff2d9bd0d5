-- uses: series_summaries, early_or_late_doses
SELECT patient_id, series_id, vaccine_name,
       coalesce(
           overriding_status,
           if(given_records > 0, if(given_records < required_doses, 'Missed', 'Completed'), 'Eligible and Due')
       ) AS vaccination_status,
       coalesce(given_records, 0) AS given_records,
       date_vaccinated,
       if(off_schedule, 'Yes', 'No') AS out_of_schedule,
       eligible_again_date AS next_eligible_date,
       incomplete_reason, code_used
FROM cohort_patients
JOIN series_rules ON dose_position = 1 AND opens_days <= age_days
LEFT JOIN series_summaries USING (patient_id, series_id)
LEFT JOIN (SELECT DISTINCT patient_id, series_id, true AS off_schedule FROM early_or_late_doses)
    USING (patient_id, series_id)
