-- uses: patient_rules
WITH contacts AS (
    SELECT DISTINCT patient_id, clinical_effective_date AS seen
    FROM observation
    WHERE is_deleted = 0 AND clinical_effective_date <= DATE '2024-01-31'
),
missed AS (
    SELECT r.patient_id, r.vaccine_id, r.first_date, c.seen
    FROM patient_rules r
    JOIN contacts c
        ON c.patient_id = r.patient_id
       AND c.seen - r.date_of_birth BETWEEN r.eligible_age_from_days AND r.maximum_age_days
    LEFT JOIN dose_history d ON d.patient_id = r.patient_id AND d.series_id = r.series_id AND d.dose_date <= c.seen
    WHERE r.overriding_status IS NULL
    GROUP BY r.patient_id, r.vaccine_id, r.first_date, c.seen, r.dose_position, r.minimum_interval_days
    HAVING count(d.dose_date) = r.dose_position - 1
       AND (c.seen - max(d.dose_date) < greatest(r.minimum_interval_days, 1)) IS NOT TRUE
)
SELECT patient_id, vaccine_id, count(*)::INT AS missed_days, min(seen) AS first_missed_date,
       max(seen) AS last_missed_date, first_date AS given_date
FROM missed
GROUP BY ALL
