-- uses: registrations, vaccine_events
SELECT * EXCLUDE (age_days, eligible_again_date),
       if(age_days <= maximum_age_days AND (eligible_again_date > DATE '2024-01-31') IS NOT TRUE, 'Yes', 'No')
           AS currently_eligible,
       eligible_again_date
FROM (
    SELECT p.patient_id, r.vaccine_id, r.vaccine_name, r.dose_number,
           p.date_of_birth + r.eligible_age_from_days AS eligible_from_date,
           p.date_of_birth + r.eligible_age_to_days AS eligible_to_date,
           r.maximum_age_days, p.age_days,
           (
               SELECT max(e.eligible_again_date) FROM vaccine_events e
               WHERE e.patient_id = p.patient_id AND e.vaccine_id = r.vaccine_id
           ) AS eligible_again_date
    FROM registrations p
    JOIN immunisation_schedule r ON r.eligible_age_from_days <= p.age_days
)
