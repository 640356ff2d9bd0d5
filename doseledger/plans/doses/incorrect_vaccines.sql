-- uses: vaccine_events
SELECT patient_id, vaccine_id,
       max(event_date) AS last_incorrect_date,
       max(COLUMNS(['eligible_again_date', 'incomplete_reason', 'code_used'])),
       count(*) FILTER (eligible_again_date > DATE '2024-01-31') > 0 AS locked_out
FROM vaccine_events
WHERE incorrect_vaccine = 'Yes'
GROUP BY ALL
