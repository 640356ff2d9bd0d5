-- uses: cohort_patients, series_code_meanings
SELECT DISTINCT observation_id, series_id, patient_id, vaccine_name, event_type,
       clinical_effective_date AS event_date, incorrect_vaccine,
       (clinical_effective_date + to_months(months))::DATE AS eligible_again_date,
       incomplete_reason, code AS code_used
FROM observation
JOIN cohort_patients USING (patient_id)
JOIN series_code_meanings ON code = core_concept_id
WHERE is_deleted = 0
