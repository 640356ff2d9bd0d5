-- uses: recall_list, series_events
WITH RECURSIVE patients AS (
    SELECT DISTINCT patient_id FROM patient_identifiable WHERE is_deleted = 0 AND patient_id IS NOT NULL
), addresses AS (
    SELECT patient_id, lower(replace(family_name, ' ', '')) AS family, lower(replace(postcode, ' ', '')) AS place
    FROM patient_identity JOIN patients USING (patient_id)
    WHERE family <> '' AND place NOT IN ('', 'qzz00000')
), reached AS (
    SELECT patient_id, patient_id AS other FROM patients
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reached r JOIN addresses a ON a.patient_id = r.other JOIN addresses b USING (family, place)
), members AS (
    SELECT patient_id, min(other) AS household_id,
           patient_id IN (SELECT patient_id FROM series_events WHERE event_type = 'Declined') AS refuses
    FROM reached
    GROUP BY patient_id
)
SELECT patient_id, household_id,
       count(*) OVER household AS members,
       count(r.doses_due) OVER household AS members_due,
       coalesce(sum(r.doses_due) OVER household, 0)::BIGINT AS doses_due,
       min(r.deadline) OVER household AS deadline,
       count(*) FILTER (refuses) OVER household AS members_refusing
FROM members LEFT JOIN recall_list r USING (patient_id)
WINDOW household AS (PARTITION BY household_id)
