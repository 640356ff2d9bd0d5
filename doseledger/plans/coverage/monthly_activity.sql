-- uses: dose_history
WITH months AS (
    SELECT DISTINCT series_id, (DATE '1999-02-01' + to_months(unnest(range(300))::INT))::DATE AS month_start
    FROM series_rules
),
dose_counts AS (
    SELECT series_id, date_trunc('month', dose_date)::DATE AS month_start, count(*) AS given
    FROM dose_history GROUP BY ALL
),
patient_counts AS (
    SELECT series_id, date_trunc('month', event_date)::DATE AS month_start,
           count(DISTINCT patient_id) FILTER (event_type = 'Declined') AS refusing,
           count(DISTINCT patient_id) FILTER (incorrect_vaccine = 'Yes') AS wrong
    FROM series_events GROUP BY ALL
)
SELECT series_id, month_start, coalesce(given, 0) AS doses,
       coalesce(refusing, 0) AS refusing_patients, coalesce(wrong, 0) AS wrong_product_patients,
       sum(doses) OVER (by_month ROWS 11 PRECEDING)::BIGINT AS doses_12_months,
       lag(doses, 12) OVER by_month AS doses_year_before
FROM months
LEFT JOIN dose_counts USING (series_id, month_start)
LEFT JOIN patient_counts USING (series_id, month_start)
WINDOW by_month AS (PARTITION BY series_id ORDER BY month_start)
