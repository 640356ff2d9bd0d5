WITH records AS (
    SELECT DISTINCT observation_id, clinical_effective_date AS day, date_of_birth, practice_id,
           nullif(lower(replace(COLUMNS('_name$|^postcode$'), ' ', '')), '')
    FROM observation LEFT JOIN unmatched_details USING (observation_id)
    WHERE is_deleted = 0 AND patient_id = 'P000000000000'
), live AS (
    SELECT * FROM patient_identifiable WHERE is_deleted = 0 AND patient_id <> 'P000000000000'
), identities AS (
    SELECT patient_id, nullif(lower(replace(COLUMNS('_name$|^postcode$'), ' ', '')), '') FROM patient_identity
), exact_points AS (
    SELECT observation_id, patient_id, 'birth' AS field FROM records JOIN live USING (date_of_birth)
    UNION
    SELECT observation_id, patient_id, 'postcode' FROM records JOIN identities USING (postcode)
    UNION
    SELECT observation_id, patient_id, 'practice' FROM records JOIN practice_registration USING (practice_id)
    WHERE day BETWEEN start_date AND coalesce(end_date, day)
), promising AS (
    -- The names add two points at most.
    SELECT observation_id, patient_id, count(*) AS points
    FROM exact_points SEMI JOIN live USING (patient_id)
    GROUP BY ALL HAVING points >= 2
), names AS (
    SELECT observation_id, patient_id, unnest(['given', 'family']) AS field,
           unnest([r.given_name, r.family_name]) AS a, unnest([i.given_name, i.family_name]) AS b
    FROM promising JOIN records r USING (observation_id) JOIN identities i USING (patient_id)
), name_points AS (
    -- DuckDB's levenshtein counts bytes, so the single edit is spelt out: at character n, in either name or both.
    SELECT DISTINCT observation_id, patient_id, field
    FROM (SELECT *, unnest(range(1, length(a) + 2)) AS n FROM names)
    WHERE a[:n - 1] = b[:n - 1] AND (a[n + 1:] IN (b[n:], b[n + 1:]) OR a[n:] = b[n + 1:])
), scores AS (
    SELECT observation_id, patient_id, points + count(field) AS score
    FROM promising LEFT JOIN name_points USING (observation_id, patient_id)
    GROUP BY observation_id, patient_id, points HAVING score >= 4
), ranked AS (
    SELECT *, score = max(score) OVER (PARTITION BY observation_id) AS leads FROM scores
)
SELECT observation_id,
       CASE count(*) FILTER (leads) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS match_state,
       CASE count(*) FILTER (leads) WHEN 1 THEN min(patient_id) FILTER (leads) END AS suggested_patient_id,
       max(score)::INT AS best_score, count(score) AS candidates
FROM records LEFT JOIN ranked USING (observation_id)
GROUP BY observation_id
