-- uses: patient_rules
SELECT m.month_end, m.vaccine_id, count(r.patient_id) AS in_window,
       count(*) FILTER (r.first_date <= m.month_end) AS covered,
       covered / nullif(in_window, 0) AS coverage
FROM (
    SELECT vaccine_id, last_day(DATE '2022-02-01' + to_months(unnest(range(24))::INT)) AS month_end
    FROM immunisation_schedule
) m
LEFT JOIN patient_rules r
    ON r.vaccine_id = m.vaccine_id
   AND m.month_end BETWEEN r.date_of_birth + r.eligible_age_from_days AND r.date_of_birth + r.maximum_age_days
GROUP BY m.month_end, m.vaccine_id
