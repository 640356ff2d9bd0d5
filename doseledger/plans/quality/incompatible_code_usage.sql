-- uses: rule_lists
SELECT vaccine_id, item_no::INT AS item_no, vaccine_name, dose_number, item AS incompatible_cluster_id,
       (list_contains(own_codes, item) AND item IN (SELECT cluster_id FROM codes_lut)) IS TRUE AS detectable,
       coalesce(records, 0) AS records, coalesce(patients, 0) AS patients
FROM (SELECT *, unnest(wrong_codes) AS item, generate_subscripts(wrong_codes, 1) AS item_no FROM rule_lists)
LEFT JOIN (
    SELECT core_concept_id AS item, count(DISTINCT observation_id) AS records, count(DISTINCT patient_id) AS patients
    FROM observation WHERE is_deleted = 0 GROUP BY ALL
) USING (item)
