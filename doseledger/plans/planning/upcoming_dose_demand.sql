-- uses: patient_rules
SELECT practice_id, vaccine_id, date_trunc('week', date_of_birth + eligible_age_from_days)::DATE AS week_start,
       count(*) AS openings,
       count(*) FILTER (r.exempt) AS exempt,
       count(*) FILTER (NOT r.exempt AND had) AS already_given,
       count(*) FILTER (NOT r.exempt AND NOT had) AS doses_needed
FROM patient_rules r
WHERE date_of_birth + eligible_age_from_days BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
GROUP BY ALL
