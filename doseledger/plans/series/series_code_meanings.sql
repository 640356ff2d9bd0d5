-- uses: series_rules
-- What each known code means for each series that names it; months is null unless it is a wrong product.
SELECT series_id, vaccine_name, code,
       CASE WHEN bool_or(listed OR list_contains(own_codes[1:2], code)) THEN 'Administration'
            WHEN bool_or(code = contraindicated_cluster_id) THEN 'Contraindicated'
            ELSE 'Declined' END AS event_type,
       if(bool_or(listed), 'Yes', 'No') AS incorrect_vaccine,
       first(coalesce(ineligibility_period_months, 0) ORDER BY dose_position) FILTER (listed) AS months,
       first(incompatible_explanation ORDER BY dose_position) FILTER (listed) AS incomplete_reason
FROM (
    SELECT *, cluster_id AS code, list_contains(wrong_codes, cluster_id) AS listed
    FROM series_rules JOIN codes_lut ON list_contains(own_codes || wrong_codes, cluster_id)
)
GROUP BY series_id, vaccine_name, code
