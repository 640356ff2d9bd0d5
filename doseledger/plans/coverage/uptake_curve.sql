-- uses: patient_rules
WITH times AS (
    SELECT vaccine_id, had, if(had, first_date - date_of_birth, age_days)::INT AS age_days FROM patient_rules
),
steps AS (
    SELECT t.vaccine_id, t.age_days,
           (SELECT count(*) FROM times o WHERE o.vaccine_id = t.vaccine_id AND o.age_days >= t.age_days) AS at_risk,
           count(*) AS vaccinated
    FROM times t
    WHERE t.had
    GROUP BY t.vaccine_id, t.age_days
)
SELECT *, 1 - product(1 - vaccinated / at_risk) OVER (PARTITION BY vaccine_id ORDER BY age_days) AS uptake
FROM steps
