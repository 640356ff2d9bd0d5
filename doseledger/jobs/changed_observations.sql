-- The observations with every changed record replaced by its newest change. Other repeats stay.
FROM observation ANTI JOIN observation_changes USING (observation_id)
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (change_id) FROM observation_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY observation_id)
