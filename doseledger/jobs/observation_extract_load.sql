WITH lines AS (
    SELECT line_id,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){7}') AS well_formed,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: nullif(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''), 'NULL')
           ) AS f
    FROM observation_extract
    WHERE line_text <> '' AND NOT starts_with(line_text, 'observation_id')
),
judged AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'bad_fields'
                WHEN regexp_full_match(f[1], '[0-9]{1,18}') IS NOT TRUE THEN 'bad_id'
                WHEN f[4] < '0001' OR f[4] IS DISTINCT FROM strftime(try_strptime(f[4], '%Y-%m-%d'), '%Y-%m-%d')
                    THEN 'bad_date'
                WHEN f[5] NOT IN ('0', '1') THEN 'bad_flag'
                WHEN f[6] < '0001'
                    OR (f[6] = strftime(try_strptime(f[6], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')) IS NOT TRUE
                    THEN 'bad_time'
           END AS reject_reason,
           if(reject_reason IS NULL, f, NULL) AS v
    FROM lines
)
SELECT line_id, reject_reason, v[1]::BIGINT AS observation_id, v[2] AS patient_id, v[3] AS core_concept_id,
       v[4]::DATE AS clinical_effective_date, v[5]::INT AS is_deleted, (v[6] || '+00')::TIMESTAMPTZ AS recorded_at,
       v[7] AS note
FROM judged
