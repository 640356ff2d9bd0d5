-- Live register rows with a birth date, repeats included.
SELECT *, (DATE '2024-01-31' - date_of_birth)::INT AS age_days
FROM patient_identifiable
WHERE is_deleted = 0 AND date_of_birth IS NOT NULL
