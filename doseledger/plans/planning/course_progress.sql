-- uses: patient_rules
WITH RECURSIVE steps AS (
    SELECT vaccine_id AS course_id, eligible_age_from_days AS course_opens, vaccine_id,
           next_dose_vaccine_id AS link, [vaccine_id] AS seen
    FROM immunisation_schedule r
    WHERE NOT EXISTS (FROM immunisation_schedule other WHERE other.next_dose_vaccine_id = r.vaccine_id)
    UNION ALL
    SELECT s.course_id, s.course_opens, r.vaccine_id, r.next_dose_vaccine_id, list_append(s.seen, r.vaccine_id)
    FROM steps s JOIN immunisation_schedule r ON r.vaccine_id = s.link
    WHERE NOT list_contains(s.seen, r.vaccine_id)
),
courses AS (
    SELECT patient_id, course_id, count(*) FILTER (reached)::INT AS steps_reached,
           list(vaccine_id ORDER BY len(seen)) AS rules, list(had ORDER BY len(seen)) AS done
    FROM steps JOIN patient_rules USING (vaccine_id)
    WHERE course_opens <= age_days
    GROUP BY ALL
)
SELECT patient_id, course_id, len(rules)::INT AS course_length, steps_reached,
       coalesce(list_position(done, false) - 1, len(rules))::INT AS steps_done,
       rules[steps_done + 1] AS next_vaccine_id,
       coalesce(list_sum(done[steps_done + 1:]::INT[]), 0)::INT AS steps_after_gap
FROM courses
