-- uses: dose_history
-- Lists every locked day, then finds the runs of consecutive days.
WITH locks AS (FROM series_events WHERE eligible_again_date > event_date),
locked_days AS (
    SELECT DISTINCT patient_id, series_id, event_date + unnest(range(eligible_again_date - event_date))::INT AS locked
    FROM locks
),
periods AS (
    SELECT patient_id, series_id, min(locked) AS locked_from, max(locked) + 1 AS eligible_again_date
    FROM (
        SELECT *, locked - row_number() OVER (PARTITION BY patient_id, series_id ORDER BY locked)::INT AS run
        FROM locked_days
    )
    GROUP BY patient_id, series_id, run
)
SELECT p.*,
       (
           SELECT count(*) FROM locks l
           WHERE l.patient_id = p.patient_id AND l.series_id = p.series_id
             AND l.event_date >= p.locked_from AND l.event_date < p.eligible_again_date
       ) AS wrong_events,
       count(*) FILTER (d.dose_date >= p.locked_from AND d.dose_date < p.eligible_again_date)::INT AS doses_during,
       min(d.dose_date) FILTER (d.dose_date >= p.eligible_again_date) AS next_dose_date
FROM periods p
LEFT JOIN dose_history d ON d.patient_id = p.patient_id AND d.series_id = p.series_id
GROUP BY p.patient_id, p.series_id, p.locked_from, p.eligible_again_date
