-- uses: rule_lists, cohort_patients
SELECT recorded_year, outcome, count(*) AS row_count, count(DISTINCT observation_id) AS records
FROM (
    SELECT observation_id, year(recorded_at AT TIME ZONE 'UTC')::INT AS recorded_year,
           CASE WHEN is_deleted IS DISTINCT FROM 0 THEN 'not_live'
                WHEN core_concept_id IS NULL THEN 'no_code'
                WHEN (core_concept_id IN (SELECT cluster_id FROM codes_lut)) IS NOT TRUE THEN 'unknown_code'
                WHEN (core_concept_id IN (SELECT unnest(own_codes) FROM rule_lists)) IS NOT TRUE THEN 'not_scheduled'
                WHEN patient_id IS NULL THEN 'no_patient'
                WHEN patient_id IN (SELECT patient_id FROM cohort_patients) THEN 'used'
                WHEN patient_id IN (SELECT patient_id FROM patient_identifiable) THEN 'outside_cohort'
                ELSE 'unregistered' END AS outcome
    FROM observation
)
GROUP BY ALL
