-- uses: cohort_patients, dose_history
WITH patients AS (
    SELECT patient_id, year(date_of_birth)::INT AS birth_year, month(date_of_birth)::INT AS birth_month,
           region_name, district_name
    FROM cohort_patients LEFT JOIN practice USING (practice_id)
), by_month AS (
    SELECT *, 1 AS detail_level,
           count(*) OVER (PARTITION BY birth_year, birth_month, region_name, district_name) AS group_size
    FROM patients
), by_district AS (
    SELECT * REPLACE (NULL AS birth_month, 2 AS detail_level,
                      count(*) OVER (PARTITION BY birth_year, region_name, district_name) AS group_size)
    FROM by_month WHERE group_size < 5
), by_region AS (
    SELECT * REPLACE (NULL::VARCHAR AS district_name, 3 AS detail_level,
                      count(*) OVER (PARTITION BY birth_year, region_name) AS group_size)
    FROM by_district WHERE group_size < 5
), by_year AS (
    SELECT * REPLACE (NULL::VARCHAR AS region_name, 4 AS detail_level,
                      count(*) OVER (PARTITION BY birth_year) AS group_size)
    FROM by_region WHERE group_size < 5
), histories AS (
    SELECT patient_id,
           list({series_id: series_id, dose_rank: dose_rank, age_weeks: age_days // 7}
                ORDER BY series_id, dose_rank) AS doses
    FROM dose_history
    GROUP BY patient_id
)
SELECT sha256('study-2024:' || patient_id) AS study_id, detail_level, birth_year, birth_month, region_name,
       district_name, group_size, coalesce(doses, []) AS doses
FROM (FROM by_month UNION ALL FROM by_district UNION ALL FROM by_region UNION ALL FROM by_year)
LEFT JOIN histories USING (patient_id)
WHERE group_size >= 5
