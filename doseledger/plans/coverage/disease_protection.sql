-- uses: patient_rules
SELECT patient_id, disease, count(*)::INT AS doses_expected, count(*) FILTER (had)::INT AS doses_received,
       max(last_date) AS last_dose_date,
       CASE doses_received WHEN 0 THEN 'none' WHEN doses_expected THEN 'full' ELSE 'partial' END AS protection
FROM patient_rules
JOIN (
    SELECT DISTINCT vaccine_id, lower(trim(unnest(string_split(diseases_protected_against, ',')), ' ')) AS disease
    FROM immunisation_schedule
) USING (vaccine_id)
WHERE reached AND disease <> ''
GROUP BY patient_id, disease
