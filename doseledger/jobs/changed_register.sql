-- The register with every changed patient replaced by their newest change. Other repeats stay.
FROM patient_identifiable ANTI JOIN patient_changes USING (patient_id)
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (change_id) FROM patient_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY patient_id)
