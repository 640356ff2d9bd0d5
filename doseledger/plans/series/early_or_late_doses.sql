-- uses: dose_sequence
SELECT observation_id, series_id, patient_id, vaccine_id, event_date, age AS age_days,
       if(age < minimum_age_days, 'early', 'late') AS timing,
       if(age < minimum_age_days, minimum_age_days - age, age - maximum_age_days) AS days_outside
FROM (SELECT *, (event_date - date_of_birth)::INT AS age FROM dose_sequence JOIN cohort_patients USING (patient_id))
JOIN (SELECT observation_id, series_id, code_used FROM series_events) USING (observation_id, series_id)
JOIN immunisation_schedule USING (vaccine_id)
WHERE event_type = 'Administration'
  AND (age < minimum_age_days OR (age > maximum_age_days AND code_used = administered_cluster_id))
