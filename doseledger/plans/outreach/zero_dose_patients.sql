-- uses: series_events
SELECT p.patient_id, p.practice_id, p.age_days,
       count(DISTINCT e.series_id) FILTER (e.event_type = 'Declined')::INT AS series_declined,
       count(DISTINCT e.series_id) FILTER (e.event_type = 'Contraindicated')::INT AS series_contraindicated,
       (
           SELECT max(o.clinical_effective_date) FROM observation o
           WHERE o.patient_id = p.patient_id AND o.is_deleted = 0
             AND o.clinical_effective_date BETWEEN p.date_of_birth AND DATE '2024-01-31'
       ) AS last_contact_date
FROM cohort_patients p
LEFT JOIN series_events e ON e.patient_id = p.patient_id
WHERE p.age_days >= 365
GROUP BY p.patient_id, p.practice_id, p.age_days, p.date_of_birth
HAVING count(*) FILTER (e.event_type = 'Administration') = 0
