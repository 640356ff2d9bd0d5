-- uses: dose_history
SELECT patient_id, series_id, dose_date, vaccine_id, dose_date - gap_days AS previous_dose_date, gap_days,
       minimum_interval_days - gap_days AS days_short
FROM dose_history JOIN immunisation_schedule USING (vaccine_id)
WHERE gap_days < minimum_interval_days
