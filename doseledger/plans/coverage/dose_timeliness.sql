-- uses: dose_history
SELECT * EXCLUDE (delays),
       list_avg(delays) AS mean_delay_days,
       delays[(doses * 50 + 99) // 100] AS median_delay_days,
       delays[(doses * 90 + 99) // 100] AS p90_delay_days
FROM (
    SELECT vaccine_id, year(dose_date)::INT AS dose_year, count(*) AS doses,
           count(*) FILTER (age_days < minimum_age_days) AS early_doses,
           count(*) FILTER (age_days > maximum_age_days) AS late_doses,
           list_sort(list(age_days - eligible_age_from_days)) AS delays
    FROM dose_history JOIN series_rules USING (vaccine_id)
    WHERE dose_rank = dose_position
    GROUP BY ALL
)
