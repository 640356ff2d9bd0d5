-- uses: series_status_report
WITH repeats AS (
    SELECT patient_id, series_id, event_date, count(*) AS records, min(observation_id) AS kept_observation_id,
           if(count(DISTINCT code_used) = 1, 'same_code', 'mixed_codes') AS duplicate_kind
    FROM series_events
    WHERE event_type = 'Administration' AND incorrect_vaccine = 'No' AND event_date IS NOT NULL
    GROUP BY patient_id, series_id, event_date
    HAVING count(*) > 1
)
SELECT repeats.*,
       (
           vaccination_status = 'Completed'
           AND given_records - sum(records - 1) OVER (PARTITION BY patient_id, series_id) < required_doses
       ) IS TRUE AS inflates_status
FROM repeats
JOIN (SELECT DISTINCT series_id, required_doses FROM series_rules) USING (series_id)
LEFT JOIN series_status_report USING (patient_id, series_id)
