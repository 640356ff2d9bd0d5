-- uses: dose_history
WITH milestones AS (
    SELECT *, (date_of_birth + to_months(milestone_months))::DATE AS milestone
    FROM (SELECT *, unnest([12, 24, 60]) AS milestone_months FROM cohort_patients)
    WHERE milestone <= DATE '2024-01-31'
),
counted AS (
    SELECT m.milestone_months, m.milestone, r.series_id,
           count(*) <= (
               SELECT count(*) FROM dose_history d
               WHERE d.patient_id = m.patient_id AND d.series_id = r.series_id AND d.dose_date <= m.milestone
           ) AS is_covered
    FROM milestones m JOIN series_rules r ON m.date_of_birth + r.eligible_age_from_days < m.milestone
    GROUP BY m.patient_id, m.milestone_months, m.milestone, r.series_id
)
SELECT milestone_months, date_trunc('quarter', milestone)::DATE AS quarter_start, series_id,
       count(*) AS patients, count(*) FILTER (is_covered) AS covered, covered / patients AS coverage
FROM counted
GROUP BY milestone_months, quarter_start, series_id
