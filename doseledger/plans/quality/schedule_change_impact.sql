-- uses: schedule_file_load, eligible_vaccinations
WITH under_current AS (
    SELECT DISTINCT patient_id, vaccine_id, true AS now
    FROM eligible_vaccinations
    WHERE currently_eligible = 'Yes' AND patient_id IS NOT NULL
),
under_proposal AS (
    SELECT patient_id, vaccine_id, true AS proposed
    FROM registrations JOIN schedule_file_load ON age_days BETWEEN eligible_age_from_days AND maximum_age_days
    WHERE patient_id IS NOT NULL
    EXCEPT
    SELECT patient_id, vaccine_id, true
    FROM observation
    JOIN codes_lut ON cluster_id = core_concept_id
    JOIN schedule_file_load
        ON cluster_id IN (administered_cluster_id, drug_cluster_id, contraindicated_cluster_id, declined_cluster_id)
       AND list_contains(string_split(nullif(incompatible_cluster_ids, ''), ','), cluster_id)
    WHERE is_deleted = 0
      AND clinical_effective_date + to_months(coalesce(ineligibility_period_months, 0)) > DATE '2024-01-31'
),
changes AS (
    SELECT vaccine_id,
           CASE WHEN old_rule IS NULL THEN 'added' WHEN new_rule IS NULL THEN 'removed'
                WHEN old_rule IS DISTINCT FROM new_rule THEN 'changed' ELSE 'same' END AS rule_change
    FROM (SELECT vaccine_id, r AS old_rule FROM immunisation_schedule r)
    FULL JOIN (SELECT vaccine_id, r AS new_rule FROM schedule_file_load r) USING (vaccine_id)
)
SELECT vaccine_id, rule_change, count(now) AS eligible_now, count(proposed) AS eligible_proposed,
       count(proposed) FILTER (now IS NULL) AS gained, count(now) FILTER (proposed IS NULL) AS lost
FROM changes
LEFT JOIN (FROM under_current FULL JOIN under_proposal USING (patient_id, vaccine_id)) USING (vaccine_id)
GROUP BY ALL
