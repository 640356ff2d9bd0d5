-- uses: registrations, rule_lists
WITH spellings AS (
    SELECT code, translate(rtrim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose
    FROM (
        SELECT core_concept_id AS code FROM observation
        UNION SELECT cluster_id FROM codes_lut
        UNION SELECT unnest(own_codes || wrong_codes) FROM rule_lists
    )
),
own AS (
    SELECT vaccine_id, loose, min(place) AS place
    FROM (SELECT vaccine_id, unnest(own_codes) AS code, unnest([1, 2, 3, 4]) AS place FROM rule_lists)
    JOIN spellings USING (code)
    GROUP BY ALL
),
wrong AS (
    SELECT vaccine_id, loose, coalesce(ineligibility_period_months, 0) AS months, incompatible_explanation
    FROM (SELECT *, unnest(wrong_codes) AS code FROM rule_lists)
    JOIN spellings USING (code)
)
SELECT o.patient_id, r.vaccine_id, r.vaccine_name, r.dose_number,
       ['Administration', 'Administration', 'Contraindicated', 'Declined'][own.place] AS event_type,
       o.clinical_effective_date AS event_date,
       if(own.place = 1 AND event_date - p.date_of_birth > r.maximum_age_days, 'Yes', 'No') AS out_of_schedule,
       if(wrong.loose IS NULL, 'No', 'Yes') AS incorrect_vaccine,
       (event_date + to_months(wrong.months))::DATE AS eligible_again_date,
       wrong.incompatible_explanation AS incomplete_reason,
       c.cluster_id AS code_used
FROM observation o
JOIN registrations p USING (patient_id)
JOIN spellings recorded ON recorded.code = o.core_concept_id
JOIN spellings known ON known.loose = recorded.loose
JOIN codes_lut c ON c.cluster_id = known.code
JOIN own ON own.loose = recorded.loose
JOIN rule_lists r ON r.vaccine_id = own.vaccine_id
LEFT JOIN wrong ON wrong.vaccine_id = own.vaccine_id AND wrong.loose = own.loose
WHERE o.is_deleted = 0
