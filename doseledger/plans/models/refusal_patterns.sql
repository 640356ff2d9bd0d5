-- uses: series_events
-- Lists every subset of every patient's refusals.
WITH RECURSIVE refusals AS (SELECT DISTINCT patient_id, series_id FROM series_events WHERE event_type = 'Declined'),
shares AS (
    SELECT *, count(DISTINCT patient_id) OVER () AS refusers, count(*) OVER (PARTITION BY series_id) / refusers AS share
    FROM refusals
),
subsets AS (
    SELECT patient_id, refusers, [series_id] AS ids, share AS by_chance FROM shares
    UNION ALL
    SELECT s.patient_id, s.refusers, list_append(s.ids, r.series_id), s.by_chance * r.share
    FROM subsets s JOIN shares r ON r.patient_id = s.patient_id AND r.series_id > s.ids[-1]
)
SELECT array_to_string(ids, ',') AS series_ids, len(ids)::INT AS set_size, count(*) AS patients,
       patients / refusers AS support, support / any_value(by_chance) AS lift
FROM subsets
WHERE len(ids) > 1
GROUP BY ids, refusers
HAVING patients > 1 AND patients * 20 >= refusers
