-- uses: dose_history
WITH other_codes AS (
    SELECT cluster_id FROM codes_lut
    EXCEPT
    SELECT unnest([administered_cluster_id, drug_cluster_id, declined_cluster_id, contraindicated_cluster_id])
    FROM immunisation_schedule
    EXCEPT
    SELECT unnest(string_split(incompatible_cluster_ids, ','))
    FROM immunisation_schedule
    WHERE incompatible_cluster_ids <> ''
), findings AS (
    SELECT series_id, core_concept_id, patient_id,
           bool_or(clinical_effective_date - dose_date BETWEEN 1 AND 28) AS is_after,
           bool_or(dose_date - clinical_effective_date BETWEEN 1 AND 28) AS is_before
    FROM observation JOIN dose_history USING (patient_id)
    WHERE is_deleted = 0 AND core_concept_id IN (FROM other_codes)
      AND age_days >= 28 AND dose_date <= DATE '2024-01-31' - 28
      AND clinical_effective_date BETWEEN dose_date - 28 AND dose_date + 28
    GROUP BY series_id, core_concept_id, patient_id, clinical_effective_date
)
SELECT series_id, core_concept_id,
       count(*) FILTER (is_after) AS findings_after,
       count(*) FILTER (is_before) AS findings_before,
       count(DISTINCT patient_id) AS patients,
       (findings_after - findings_before) / sqrt(findings_after + findings_before) AS score,
       score > 4 AS signal
FROM findings
WHERE is_after <> is_before
GROUP BY series_id, core_concept_id
