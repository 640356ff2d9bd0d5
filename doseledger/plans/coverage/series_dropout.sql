-- uses: patient_rules
SELECT vaccine_id, year(date_of_birth)::INT AS birth_year, count(*) AS patients,
       count(*) FILTER (series_doses >= 1) AS started,
       count(*) FILTER (series_doses >= dose_position - 1) AS had_previous,
       count(*) FILTER (series_doses >= dose_position) AS had_dose,
       (started - had_dose) / nullif(started, 0) AS dropout_rate
FROM patient_rules
WHERE dose_position >= 2 AND age_days > maximum_age_days
GROUP BY vaccine_id, birth_year
