-- uses: registrations
SELECT patient_id, date_of_birth, age_days, practice_id, count(*) OVER (PARTITION BY patient_id) AS source_rows
FROM registrations
WHERE patient_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id ORDER BY updated_at DESC NULLS LAST, date_of_birth, practice_id NULLS LAST
)
