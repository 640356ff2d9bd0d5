-- uses: dose_status_detail
SELECT patient_id, dose.vaccine_name,
       coalesce(vaccination_status, 'Eligible and Due') AS vaccination_status,
       coalesce(last_given_date, detail.last_incorrect_date) AS date_vaccinated,
       coalesce(out_of_schedule, 'No') AS out_of_schedule,
       detail.eligible_again_date AS next_eligible_date,
       wrong.incomplete_reason,
       coalesce(incorrect_code, given_code, declined_code, contraindicated_code) AS code_used
FROM eligible_vaccinations dose
LEFT JOIN (FROM vaccine_events WHERE event_type = 'Administration') USING (patient_id, vaccine_id)
LEFT JOIN dose_status_detail detail USING (patient_id, vaccine_id)
LEFT JOIN incorrect_vaccines wrong USING (patient_id, vaccine_id)
