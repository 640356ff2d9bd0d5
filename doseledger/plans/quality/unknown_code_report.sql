WITH spellings AS (
    SELECT code, translate(trim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain,
           bool_or(is_known) AS is_known
    FROM (
        SELECT core_concept_id AS code, false AS is_known FROM observation
        UNION SELECT cluster_id, true FROM codes_lut
    )
    GROUP BY ALL
)
SELECT o.core_concept_id, count(DISTINCT observation_id) AS records, count(DISTINCT patient_id) AS patients,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       min(known.code) AS suggested_cluster_id
FROM observation o
JOIN spellings recorded ON recorded.code = o.core_concept_id AND NOT recorded.is_known
LEFT JOIN spellings known ON known.plain = recorded.plain AND known.is_known
WHERE o.is_deleted = 0
GROUP BY ALL
