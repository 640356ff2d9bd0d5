-- uses: vaccine_events
SELECT patient_id, vaccine_id,
       if(bool_or(event_type = 'Contraindicated'), 'Contraindicated', 'Declined') AS exemption,
       max(code_used) FILTER (event_type = 'Declined') AS declined_code,
       max(code_used) FILTER (event_type = 'Contraindicated') AS contraindicated_code,
       max(event_date) AS last_event_date
FROM vaccine_events
WHERE event_type <> 'Administration'
GROUP BY ALL
