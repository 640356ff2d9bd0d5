WITH checked AS (
    SELECT patient_id,
           (is_deleted IN (0, 1)) IS NOT TRUE AS bad_flag,
           live AND date_of_birth IS NULL AS missing_birth,
           live AND date_of_birth > DATE '2024-01-31' AS future_birth,
           live AND (practice_id IN (SELECT practice_id FROM practice)) IS NOT TRUE AS unknown_practice,
           live AND count(*) FILTER (live) OVER patient > 1 AS repeated_live,
           live AND count(DISTINCT date_of_birth) FILTER (live) OVER patient > 1 AS conflicting_birth
    FROM (SELECT *, is_deleted = 0 AS live FROM patient_identifiable WHERE patient_id IS NOT NULL)
    WINDOW patient AS (PARTITION BY patient_id)
)
SELECT patient_id, finding, count(*) AS row_count
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (patient_id)) INTO NAME finding VALUE applies)
WHERE applies
GROUP BY ALL
UNION ALL
SELECT patient_id, 'missing_id', count(*) FROM patient_identifiable WHERE patient_id IS NULL GROUP BY patient_id
