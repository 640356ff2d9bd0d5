-- uses: eligible_vaccinations, administered_doses, incorrect_vaccines, vaccine_exemptions
SELECT patient_id, vaccine_id, vaccine_name, dose_number,
       coalesce(
           exemption,
           if(wrong.code_used IS NULL, NULL, 'Incomplete Course'),
           if(administered_count IS NULL, 'Eligible and Due', NULL),
           if(administered_count < required_records, 'Missed', 'Completed')
       ) AS vaccination_status,
       required_records,
       coalesce(administered_count, 0) AS given_records,
       late_records,
       last_administered_date AS last_given_date, last_incorrect_date, eligible_again_date,
       given.code_used AS given_code, wrong.code_used AS incorrect_code, declined_code, contraindicated_code,
       report_rows
FROM (
    SELECT patient_id, vaccine_id,
           count(*) FILTER (out_of_schedule = 'Yes') AS late_records, count(*) * registered AS report_rows
    FROM (SELECT patient_id, vaccine_id, count(*) AS registered FROM eligible_vaccinations GROUP BY ALL)
    LEFT JOIN (FROM vaccine_events WHERE event_type = 'Administration') USING (patient_id, vaccine_id)
    GROUP BY patient_id, vaccine_id, registered
)
JOIN rule_lists USING (vaccine_id)
LEFT JOIN administered_doses given USING (patient_id, vaccine_id)
LEFT JOIN incorrect_vaccines wrong USING (patient_id, vaccine_id)
LEFT JOIN vaccine_exemptions USING (patient_id, vaccine_id)
