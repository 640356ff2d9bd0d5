SELECT * EXCLUDE (change_id), change_id AS last_change_id
FROM (FROM patient_identifiable UNION ALL BY NAME FROM patient_changes)
WHERE patient_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id
    ORDER BY change_id DESC NULLS LAST, is_deleted NULLS LAST, updated_at DESC NULLS LAST,
             date_of_birth NULLS LAST, practice_id NULLS LAST
)
