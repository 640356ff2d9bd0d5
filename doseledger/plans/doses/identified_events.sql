-- uses: registrations, rule_lists
-- Dose-level events with the observation row that each came from; copy_no tells its copies apart.
SELECT o.observation_id, o.recorded_at, o.copy_no, o.patient_id, r.vaccine_id, r.vaccine_name, r.dose_number,
       ['Administration', 'Administration', 'Contraindicated', 'Declined'][list_position(r.own_codes, c.cluster_id)]
           AS event_type,
       o.clinical_effective_date AS event_date,
       if(c.cluster_id = r.own_codes[1] AND event_date - p.date_of_birth > r.maximum_age_days, 'Yes', 'No')
           AS out_of_schedule,
       if(w.item IS NULL, 'No', 'Yes') AS incorrect_vaccine,
       (event_date + to_months(w.months))::DATE AS eligible_again_date,
       w.incompatible_explanation AS incomplete_reason,
       c.cluster_id AS code_used
FROM (SELECT *, row_number() OVER (PARTITION BY observation_id) AS copy_no FROM observation WHERE is_deleted = 0) o
JOIN registrations p USING (patient_id)
JOIN codes_lut c ON c.cluster_id = o.core_concept_id
JOIN rule_lists r ON list_contains(r.own_codes, c.cluster_id)
LEFT JOIN (
    SELECT vaccine_id, unnest(wrong_codes) AS item, coalesce(ineligibility_period_months, 0) AS months,
           incompatible_explanation
    FROM rule_lists
) w ON w.vaccine_id = r.vaccine_id AND w.item = c.cluster_id
