-- uses: dose_history
WITH visits AS (SELECT *, count(*) OVER (PARTITION BY series_id) AS series_visits FROM dose_history)
SELECT a.series_id AS series_id_a, b.series_id AS series_id_b,
       count(*) AS visits_together, count(DISTINCT patient_id) AS patients,
       a.series_visits AS visits_a, b.series_visits AS visits_b,
       visits_together / (visits_a + visits_b - visits_together) AS overlap
FROM visits a JOIN visits b USING (patient_id, dose_date)
WHERE a.series_id < b.series_id
GROUP BY a.series_id, b.series_id, a.series_visits, b.series_visits
