-- uses: series_events
-- What each patient's events for a series amount to.
SELECT patient_id, series_id,
       count(*) FILTER (given) AS given_records,
       bool_or(event_type <> 'Administration') AS exempt,
       CASE WHEN bool_or(event_type = 'Contraindicated') THEN 'Contraindicated'
            WHEN bool_or(event_type = 'Declined') THEN 'Declined'
            WHEN bool_or(wrong) THEN 'Incomplete Course' END AS overriding_status,
       coalesce(max(event_date) FILTER (given), max(event_date) FILTER (wrong)) AS date_vaccinated,
       max(eligible_again_date) AS eligible_again_date,
       max(incomplete_reason) AS incomplete_reason,
       coalesce(
           max(code_used) FILTER (wrong),
           last(code_used ORDER BY event_date, code_used) FILTER (given AND event_date IS NOT NULL),
           max(code_used) FILTER (event_type = 'Declined'),
           max(code_used) FILTER (event_type = 'Contraindicated')
       ) AS code_used
FROM (
    SELECT *, incorrect_vaccine = 'Yes' AS wrong, event_type = 'Administration' AND NOT wrong AS given
    FROM series_events
)
GROUP BY patient_id, series_id
