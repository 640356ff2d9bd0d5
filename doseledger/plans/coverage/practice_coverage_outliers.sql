-- uses: series_status_report
SELECT practice_id, series_id, count(*) AS patients, count(*) FILTER (done) AS completed,
       sum(p) AS expected, sqrt(sum(p * (1 - p))) AS std_dev,
       CASE WHEN expected - completed - 3 * std_dev >= 0.000001 THEN 'low'
            WHEN completed - expected - 3 * std_dev >= 0.000001 THEN 'high'
            ELSE 'within' END AS outlier
FROM (
    SELECT practice_id, series_id, vaccination_status = 'Completed' AS done,
           avg(done::INT) OVER (PARTITION BY series_id, year(date_of_birth)) AS p
    FROM series_status_report JOIN cohort_patients USING (patient_id)
    WHERE practice_id IS NOT NULL
)
GROUP BY practice_id, series_id
