-- uses: series_events
WITH judged AS (
    SELECT DISTINCT observation_id, practice_id,
           ((recorded_at AT TIME ZONE 'UTC')::DATE - event_date)::INT AS lag,
           CASE WHEN event_date IS NULL THEN 'undated' WHEN event_date < date_of_birth THEN 'before_birth'
                WHEN lag < 0 THEN 'postdated' ELSE 'plausible' END AS verdict
    FROM series_events
    JOIN cohort_patients USING (patient_id)
    JOIN observation USING (observation_id)
)
SELECT practice_id, count(*) AS records,
       count(*) FILTER (verdict = 'undated') AS undated,
       count(*) FILTER (verdict = 'before_birth') AS before_birth,
       count(*) FILTER (verdict = 'postdated') AS postdated,
       count(*) FILTER (verdict = 'plausible') AS plausible,
       count(*) FILTER (verdict = 'plausible' AND lag > 0) AS entered_later,
       avg(lag) FILTER (verdict = 'plausible') AS mean_lag_days,
       (list(lag ORDER BY lag) FILTER (verdict = 'plausible'))[(plausible * 95 + 99) // 100] AS p95_lag_days
FROM judged
GROUP BY practice_id
