SELECT column_name, column_value, count(*) AS approx_rows, (SELECT count(*) FROM observation) AS total_rows
FROM (
    SELECT 'patient_id' AS column_name, patient_id AS column_value FROM observation
    UNION ALL SELECT 'core_concept_id', core_concept_id FROM observation
)
WHERE column_value IS NOT NULL
GROUP BY column_name, column_value
HAVING count(*) * 100 >= (SELECT count(*) FROM observation)
