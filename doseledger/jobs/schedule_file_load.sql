WITH lines AS (
    SELECT line_no,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: nullif(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''), 'NULL')
           ) AS f
    FROM schedule_file
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){21}')
),
sound AS (
    FROM lines
    WHERE list_count(list_select(f, [1, 2, 3, 9, 10, 11, 13, 14, 15])) = 9
      AND regexp_full_match(array_to_string(list_select(f, [1, 9, 10, 11, 12, 13, 14, 20]), ''), '[0-9]*')
      AND list_bool_and([n IS NULL OR try_cast(n AS BIGINT) IS NOT NULL FOR n IN list_select(f, [1, 12])])
      AND list_bool_and([n IS NULL OR try_cast(n AS INT) IS NOT NULL FOR n IN list_select(f, [9, 10, 11, 13, 14, 20])])
)
SELECT try_cast(f[1] AS BIGINT) AS vaccine_id, f[2] AS vaccine_name, f[3] AS dose_number,
       f[4] AS diseases_protected_against, f[5] AS vaccine_code, f[6] AS trade_name,
       f[7] AS administration_route, f[8] AS schedule_age,
       try_cast(f[9] AS INT) AS minimum_age_days, try_cast(f[10] AS INT) AS maximum_age_days,
       try_cast(f[11] AS INT) AS minimum_interval_days, try_cast(f[12] AS BIGINT) AS next_dose_vaccine_id,
       try_cast(f[13] AS INT) AS eligible_age_from_days, try_cast(f[14] AS INT) AS eligible_age_to_days,
       f[15] AS administered_cluster_id, f[16] AS drug_cluster_id, f[17] AS declined_cluster_id,
       f[18] AS contraindicated_cluster_id, f[19] AS incompatible_cluster_ids,
       try_cast(f[20] AS INT) AS ineligibility_period_months, f[21] AS incompatible_explanation
FROM sound
QUALIFY line_no = min(line_no) OVER (PARTITION BY vaccine_id)
