-- uses: vaccine_events
SELECT patient_id, vaccine_id,
       count(*) AS administered_count,
       max(event_date) AS last_administered_date,
       last(code_used ORDER BY event_date, code_used) FILTER (event_date IS NOT NULL) AS code_used
FROM vaccine_events
WHERE event_type = 'Administration' AND incorrect_vaccine = 'No'
GROUP BY ALL
