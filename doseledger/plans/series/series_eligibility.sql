-- uses: series_summaries
SELECT patient_id, vaccine_id, series_id, dose_position,
       date_of_birth + eligible_age_from_days AS eligible_from_date,
       date_of_birth + eligible_age_to_days AS eligible_to_date,
       if(age_days <= maximum_age_days AND (eligible_again_date > DATE '2024-01-31') IS NOT TRUE, 'Yes', 'No')
           AS currently_eligible,
       eligible_again_date
FROM cohort_patients
JOIN series_rules ON eligible_age_from_days <= age_days
LEFT JOIN series_summaries USING (patient_id, series_id)
