WITH starting AS (
    FROM patient_identifiable
    WHERE patient_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id
        ORDER BY is_deleted NULLS LAST, updated_at DESC NULLS LAST, date_of_birth NULLS LAST, practice_id NULLS LAST
    )
),
altered AS (
    SELECT *, {'birth': date_of_birth, 'flag': is_deleted, 'practice': practice_id} AS state
    FROM (FROM starting UNION BY NAME FROM patient_changes)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_id ORDER BY change_id NULLS FIRST)
)
SELECT patient_id, row_number() OVER in_order::INT AS version_no, date_of_birth, is_deleted, practice_id, change_id,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to,
       lead(patient_id) OVER in_order IS NULL AS is_current
FROM altered
WINDOW in_order AS (PARTITION BY patient_id ORDER BY change_id NULLS FIRST)
