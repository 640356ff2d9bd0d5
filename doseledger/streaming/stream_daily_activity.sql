-- uses: rule_lists
SELECT recorded_date, vaccine_name,
       ['Administration', 'Administration', 'Contraindicated', 'Declined'][place] AS event_type,
       count(*) AS records,
       count(*) FILTER (clinical_effective_date < recorded_date) AS backdated,
       count(*) FILTER (clinical_effective_date IS NULL) AS undated
FROM (
    SELECT observation_id, (recorded_at AT TIME ZONE 'UTC')::DATE AS recorded_date, clinical_effective_date,
           vaccine_name, min(list_position(own_codes, cluster_id)) AS place
    FROM observation
    JOIN codes_lut ON cluster_id = core_concept_id
    JOIN rule_lists ON list_contains(own_codes, cluster_id)
    WHERE is_deleted = 0
    GROUP BY ALL
)
GROUP BY ALL
