-- uses: patient_rules
WITH RECURSIVE lacking AS (
    SELECT *, date_of_birth + maximum_age_days AS deadline, greatest(minimum_interval_days, 1) AS gap,
           greatest(DATE '2024-01-31', date_of_birth + eligible_age_from_days, eligible_again_date) AS allowed
    FROM patient_rules
    WHERE opens_days <= age_days AND NOT exempt AND dose_position > series_doses
),
planned AS (
    SELECT patient_id, series_id, dose_position, greatest(allowed, series_last_date + gap) AS planned_date
    FROM lacking
    WHERE dose_position = series_doses + 1 AND planned_date <= deadline
    UNION ALL
    SELECT l.patient_id, l.series_id, l.dose_position, greatest(l.allowed, p.planned_date + l.gap) AS next_date
    FROM planned p
    JOIN lacking l
        ON l.patient_id = p.patient_id AND l.series_id = p.series_id AND l.dose_position = p.dose_position + 1
    WHERE next_date <= l.deadline
)
SELECT patient_id, vaccine_id, series_id, dose_position, planned_date, deadline
FROM lacking LEFT JOIN planned USING (patient_id, series_id, dose_position)
