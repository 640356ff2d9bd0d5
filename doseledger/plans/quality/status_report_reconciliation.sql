-- uses: vaccination_status_report, series_status_report
SELECT vaccine_name, dose_statuses, vaccination_status AS series_status, count(*) AS patients,
       dose_statuses IS NOT DISTINCT FROM vaccination_status AS agrees
FROM (
    SELECT patient_id, vaccine_name,
           string_agg(DISTINCT vaccination_status, '|' ORDER BY vaccination_status) AS dose_statuses
    FROM vaccination_status_report
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN series_status_report USING (patient_id, vaccine_name)
GROUP BY vaccine_name, dose_statuses, vaccination_status
