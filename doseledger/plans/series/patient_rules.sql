-- uses: dose_history, series_summaries
-- Every cohort patient with every rule, and what the patient has had of that rule and of its series.
SELECT p.*, r.*,
       r.eligible_age_from_days <= p.age_days AS reached,
       of_rule.first_date IS NOT NULL AS had,
       of_rule.first_date, of_rule.last_date,
       coalesce(of_series.doses, 0) AS series_doses,
       of_series.last_date AS series_last_date,
       coalesce(s.exempt, false) AS exempt,
       s.overriding_status, s.eligible_again_date
FROM cohort_patients p
JOIN series_rules r ON true
LEFT JOIN (
    SELECT patient_id, vaccine_id, min(dose_date) AS first_date, max(dose_date) AS last_date
    FROM dose_history GROUP BY ALL
) of_rule USING (patient_id, vaccine_id)
LEFT JOIN (
    SELECT patient_id, series_id, count(*) AS doses, max(dose_date) AS last_date FROM dose_history GROUP BY ALL
) of_series USING (patient_id, series_id)
LEFT JOIN series_summaries s USING (patient_id, series_id)
