WITH records AS (
    SELECT DISTINCT observation_id, vaccine_name, patient_id, clinical_effective_date AS event_date,
           cluster_id AS code_used, cluster_id = drug_cluster_id AS is_drug,
           cluster_id = administered_cluster_id AS is_administered
    FROM observation
    JOIN codes_lut ON cluster_id = core_concept_id
    JOIN immunisation_schedule ON cluster_id IN (administered_cluster_id, drug_cluster_id)
    WHERE is_deleted = 0 AND patient_id IS NOT NULL AND clinical_effective_date IS NOT NULL
)
SELECT DISTINCT observation_id, vaccine_name, patient_id, event_date, code_used
FROM records drug
WHERE is_drug AND NOT EXISTS (
    FROM records given
    WHERE given.is_administered AND given.observation_id <> drug.observation_id
      AND given.patient_id = drug.patient_id AND given.vaccine_name = drug.vaccine_name
      AND given.event_date BETWEEN drug.event_date - 7 AND drug.event_date + 7
)
