-- uses: patient_rules
-- Works out eligibility on every day, and keeps the days on which it differs from the day before.
SELECT patient_id, vaccine_id, change_date, if(eligible, 'Yes', 'No') AS currently_eligible,
       CASE WHEN eligible THEN if(age = eligible_age_from_days, 'window_opened', 'lockout_ended')
            ELSE if(age > maximum_age_days, 'window_closed', 'left_cohort') END AS reason
FROM (
    SELECT *, DATE '2024-01-31' + ahead::INT AS change_date, age_days + ahead AS age,
           age < 9125 AND age BETWEEN eligible_age_from_days AND maximum_age_days
               AND (change_date < eligible_again_date) IS NOT TRUE AS eligible
    FROM (SELECT *, unnest(range(30)) AS ahead FROM patient_rules)
)
QUALIFY eligible <> lag(eligible) OVER (PARTITION BY patient_id, vaccine_id ORDER BY change_date)
