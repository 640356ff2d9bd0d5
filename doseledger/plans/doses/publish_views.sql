-- uses: vaccination_status_report
SELECT vaccine_name, vaccination_status,
       count(*) AS report_rows,
       count(DISTINCT patient_id) AS patients,
       count(*) FILTER (out_of_schedule = 'Yes') AS out_of_schedule_rows,
       max(date_vaccinated) AS last_vaccinated
FROM vaccination_status_report
GROUP BY ALL
