-- uses: series_status_report
SELECT ['practice', 'district', 'region', 'total'][bit_count(grouping(region_name, district_name, practice_id)) + 1]
           AS area_level,
       region_name, district_name, practice_id, series_id,
       count(*) AS patients,
       count(*) FILTER (vaccination_status = 'Completed') AS completed,
       count(*) FILTER (vaccination_status = 'Missed') AS missed,
       count(*) FILTER (vaccination_status = 'Eligible and Due') AS due,
       count(*) FILTER (vaccination_status = 'Incomplete Course') AS incomplete,
       count(*) FILTER (vaccination_status = 'Declined') AS declined,
       count(*) FILTER (vaccination_status = 'Contraindicated') AS contraindicated,
       completed / patients AS coverage
FROM series_status_report
JOIN cohort_patients USING (patient_id)
LEFT JOIN practice USING (practice_id)
GROUP BY series_id, ROLLUP (region_name, district_name, practice_id)
