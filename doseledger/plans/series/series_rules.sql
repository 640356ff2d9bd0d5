-- uses: rule_lists
-- Every column of each rule, with the facts of its series.
SELECT *,
       min(vaccine_id) OVER series AS series_id,
       row_number() OVER (series ORDER BY dose_count, vaccine_id)::INT AS dose_position,
       count(*) OVER series AS series_length,
       max(dose_count) OVER series AS required_doses,
       min(eligible_age_from_days) OVER series AS opens_days,
       first_value(maximum_age_days) OVER (series ORDER BY dose_count DESC, vaccine_id DESC) AS closes_days
FROM rule_lists
WINDOW series AS (PARTITION BY vaccine_name)
