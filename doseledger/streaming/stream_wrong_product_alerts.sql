-- uses: cohort_patients, series_code_meanings
SELECT DISTINCT observation_id, series_id, min(change_id) OVER alert AS first_change_id,
       patient_id, code AS code_used, clinical_effective_date AS event_date,
       (clinical_effective_date + to_months(months))::DATE AS eligible_again_date,
       if(change_id = newest_id, 'open', 'withdrawn') AS alert_state
FROM (SELECT *, max(change_id) OVER (PARTITION BY observation_id) AS newest_id FROM observation_changes)
JOIN cohort_patients USING (patient_id)
JOIN series_code_meanings ON code = core_concept_id
WHERE is_deleted = 0 AND incorrect_vaccine = 'Yes'
WINDOW alert AS (PARTITION BY observation_id, series_id)
QUALIFY change_id = max(change_id) OVER alert
