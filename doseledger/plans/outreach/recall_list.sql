-- uses: patient_rules, series_eligibility
SELECT *, row_number() OVER (PARTITION BY practice_id ORDER BY deadline, patient_id)::INT AS call_order
FROM (
    SELECT patient_id, practice_id,
           count(*)::INT AS doses_due,
           string_agg(vaccine_id::VARCHAR, ',' ORDER BY vaccine_id) AS due_vaccine_ids,
           min(date_of_birth + maximum_age_days) AS deadline
    FROM patient_rules r JOIN series_eligibility e USING (patient_id, vaccine_id)
    WHERE e.currently_eligible = 'Yes' AND r.dose_position = r.series_doses + 1 AND NOT r.exempt
    GROUP BY patient_id, practice_id
)
