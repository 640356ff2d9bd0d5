-- uses: dose_history
WITH RECURSIVE judged AS (
    SELECT DISTINCT patient_id, series_id, 0 AS dose_rank, NULL::DATE AS dose_date,
           NULL::BIGINT AS target_vaccine_id, NULL::VARCHAR AS verdict,
           0 AS valid_doses, 1 AS next_position, NULL::DATE AS last_valid
    FROM dose_history
    UNION ALL
    SELECT j.patient_id, j.series_id, d.dose_rank, d.dose_date, r.vaccine_id,
           CASE WHEN r.vaccine_id IS NULL THEN 'extra'
                WHEN d.age_days < r.minimum_age_days THEN 'too_young'
                WHEN d.dose_date - j.last_valid < r.minimum_interval_days THEN 'too_soon'
                ELSE 'valid' END AS outcome,
           j.valid_doses + (outcome = 'valid')::INT,
           j.next_position + (outcome = 'valid' AND r.dose_number <> 'Annual')::INT,
           if(outcome = 'valid', d.dose_date, j.last_valid)
    FROM judged j
    JOIN dose_history d
        ON d.patient_id = j.patient_id AND d.series_id = j.series_id AND d.dose_rank = j.dose_rank + 1
    LEFT JOIN series_rules r ON r.series_id = j.series_id AND r.dose_position = j.next_position
)
SELECT patient_id, series_id, dose_date, target_vaccine_id, verdict, valid_doses FROM judged WHERE dose_rank > 0
