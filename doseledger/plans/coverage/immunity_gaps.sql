-- uses: disease_protection
SELECT region_name, district_name, disease, count(*) AS patients,
       count(*) FILTER (protection = 'full') AS fully_protected,
       count(*) FILTER (protection = 'partial') AS partly_protected,
       count(*) FILTER (protection = 'none') AS unprotected,
       greatest((patients * 95 + 99) // 100 - fully_protected, 0) AS shortfall
FROM disease_protection
JOIN cohort_patients USING (patient_id)
LEFT JOIN practice USING (practice_id)
GROUP BY region_name, district_name, disease
