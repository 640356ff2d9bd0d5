-- uses: patient_rules
SELECT patient_id,
       count(vaccine_id)::INT AS doses_expected,
       count(*) FILTER (had)::INT AS doses_had,
       count(*) FILTER (NOT had AND r.age_days <= maximum_age_days)::INT AS doses_open,
       doses_expected - doses_had - doses_open AS doses_lapsed,
       doses_had = doses_expected AS up_to_date,
       min(r.date_of_birth + eligible_age_from_days) FILTER (NOT had) AS behind_since
FROM cohort_patients
LEFT JOIN (FROM patient_rules WHERE reached) r USING (patient_id)
GROUP BY patient_id
