-- uses: registrations_of_any_age AS registrations, dose_history, registration_timeline
WITH of_age AS (
    SELECT patient_id, vaccine_id, year::INT AS year, make_date(year, 12, 31) AS day
    FROM cohort_patients, immunisation_schedule, range(1998, 2024) AS years(year)
    WHERE day - date_of_birth BETWEEN eligible_age_from_days AND least(maximum_age_days, 9124)
), first_doses AS (
    SELECT patient_id, vaccine_id, min(dose_date) AS dose_date FROM dose_history GROUP BY ALL
), listed AS (
    SELECT patient_id, vaccine_id, practice_id, year, coalesce(dose_date <= day, false) AS covered
    FROM of_age JOIN registration_timeline USING (patient_id) LEFT JOIN first_doses USING (patient_id, vaccine_id)
    WHERE day BETWEEN from_date AND to_date AND practice_id IS NOT NULL
), compared AS (
    SELECT patient_id, vaccine_id, practice_id, year, earlier.covered AS before, later.covered AS after
    FROM (SELECT * REPLACE (year + 1 AS year) FROM listed) earlier
    FULL JOIN listed later USING (patient_id, vaccine_id, practice_id, year)
)
SELECT practice_id, c.vaccine_id, c.year AS report_year,
       CASE WHEN before IS NULL THEN if(other.year IS NULL, 'aged_in', 'moved_in')
            WHEN after IS NULL THEN if(other.year IS NULL, 'aged_out', 'moved_out')
            WHEN after AND NOT before THEN 'caught_up'
            ELSE 'stayed' END AS flow,
       count(*) AS patients, count(*) FILTER (before) AS covered_before, count(*) FILTER (after) AS covered_after
FROM compared c
LEFT JOIN of_age other ON other.patient_id = c.patient_id AND other.vaccine_id = c.vaccine_id
                      AND other.year = if(before IS NULL, c.year - 1, c.year)
WHERE c.year BETWEEN 1999 AND 2023
GROUP BY ALL
