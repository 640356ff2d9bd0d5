-- uses: vaccination_status_report
WITH stored AS (
    SELECT 'vaccine_events' AS result_name, patient_id, vaccine_name, out_of_schedule AS flag FROM vaccine_events
    UNION ALL
    SELECT 'eligible_vaccinations', patient_id, vaccine_name, currently_eligible FROM eligible_vaccinations
    UNION ALL
    SELECT 'vaccination_status_report', patient_id, vaccine_name, out_of_schedule FROM vaccination_status_report
)
SELECT result_name, DATE '2024-01-31' AS as_of_date, count(flag) AS row_count,
       count(DISTINCT patient_id) AS patients, count(DISTINCT vaccine_name) AS vaccines,
       count(*) FILTER (flag = 'Yes') AS flagged_rows
FROM (SELECT unnest(['vaccine_events', 'eligible_vaccinations', 'vaccination_status_report']) AS result_name)
LEFT JOIN stored USING (result_name)
GROUP BY result_name
