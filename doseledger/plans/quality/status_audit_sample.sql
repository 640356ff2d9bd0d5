-- uses: series_status_report
SELECT patient_id, series_id, vaccination_status,
       row_number() OVER (stratum ORDER BY sha256(patient_id || ':' || vaccine_name), patient_id)::INT AS draw_order,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 20) AS weight
FROM series_status_report
WINDOW stratum AS (PARTITION BY series_id, vaccination_status)
QUALIFY draw_order <= 20
