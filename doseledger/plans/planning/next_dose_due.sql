-- uses: patient_rules
SELECT d.patient_id, d.series_id, d.dose_date AS last_dose_date, n.vaccine_id AS next_vaccine_id,
       greatest(
           n.date_of_birth + n.eligible_age_from_days, d.dose_date + n.minimum_interval_days, n.eligible_again_date
       ) AS due_date,
       n.date_of_birth + n.maximum_age_days AS deadline,
       CASE WHEN deadline < DATE '2024-01-31' OR deadline < due_date THEN 'expired'
            WHEN due_date > DATE '2024-01-31' THEN 'upcoming'
            ELSE 'due' END AS due_state
FROM (FROM dose_history QUALIFY dose_date = max(dose_date) OVER (PARTITION BY patient_id, series_id)) d
JOIN immunisation_schedule r ON r.vaccine_id = d.vaccine_id
JOIN patient_rules n ON n.patient_id = d.patient_id AND n.vaccine_id = r.next_dose_vaccine_id
WHERE NOT n.had
