-- Each rule with its four codes in order of precedence, its wrong products and its dose counts.
SELECT *,
       [administered_cluster_id, drug_cluster_id, contraindicated_cluster_id, declined_cluster_id] AS own_codes,
       coalesce(string_split(nullif(incompatible_cluster_ids, ''), ','), []) AS wrong_codes,
       if(regexp_full_match(dose_number, '[0-9]+'), try_cast(dose_number AS BIGINT), 1) AS required_records,
       if(regexp_full_match(dose_number, '[0-9]{1,9}'), try_cast(dose_number AS INT), 1) AS dose_count
FROM immunisation_schedule
