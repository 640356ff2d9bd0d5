SELECT * EXCLUDE (change_id), change_id AS last_change_id
FROM (FROM observation UNION ALL BY NAME FROM observation_changes)
QUALIFY 1 = row_number() OVER (PARTITION BY observation_id ORDER BY change_id DESC NULLS LAST)
