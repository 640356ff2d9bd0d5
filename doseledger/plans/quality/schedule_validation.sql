-- uses: schedule_file_load
WITH RECURSIVE rules AS (
    SELECT *,
           [administered_cluster_id, drug_cluster_id, contraindicated_cluster_id, declined_cluster_id] AS own,
           coalesce(string_split(nullif(incompatible_cluster_ids, ''), ','), []) AS wrong,
           list(vaccine_id) OVER (PARTITION BY edition) AS rule_ids,
           (SELECT coalesce(list(cluster_id), []) FROM codes_lut) AS known
    FROM (
        SELECT 'current' AS edition, * FROM immunisation_schedule
        UNION ALL SELECT 'proposed', * FROM schedule_file_load
    )
),
reachable AS (
    SELECT edition, vaccine_id, next_dose_vaccine_id AS reached FROM rules
    UNION
    SELECT w.edition, w.vaccine_id, r.next_dose_vaccine_id
    FROM reachable w JOIN rules r ON r.edition = w.edition AND r.vaccine_id = w.reached
),
checks AS (
    SELECT edition, vaccine_id,
           minimum_age_days > maximum_age_days OR eligible_age_from_days > eligible_age_to_days AS reversed_window,
           eligible_age_to_days <> maximum_age_days AS window_mismatch,
           NOT list_contains(rule_ids, next_dose_vaccine_id) AS missing_next,
           EXISTS (
               FROM reachable w WHERE w.edition = r.edition AND w.vaccine_id = r.vaccine_id AND w.reached = r.vaccine_id
           ) AS next_cycle,
           NOT list_has_all(known, own) AS unknown_code,
           list_has_any(wrong, own) AS own_code_incompatible,
           NOT list_has_all(known, wrong) AS unknown_incompatible,
           list_unique(wrong) < len(wrong) AS repeated_incompatible,
           len(wrong) > 0 AND coalesce(ineligibility_period_months, 0) < 1 AS no_lockout
    FROM rules r
)
SELECT edition, vaccine_id, finding
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (edition, vaccine_id)) INTO NAME finding VALUE applies)
WHERE applies
