WITH usable AS (
    SELECT *, coalesce(end_date, DATE '2024-01-31') AS last_date
    FROM practice_registration
    WHERE patient_id IS NOT NULL AND practice_id IS NOT NULL AND start_date <= last_date
), boundaries AS (
    SELECT patient_id, start_date AS day FROM usable UNION SELECT patient_id, last_date + 1 FROM usable
), responsible AS (
    SELECT b.patient_id, day, first(practice_id ORDER BY start_date DESC, registration_id DESC) AS practice_id
    FROM boundaries b LEFT JOIN usable u ON u.patient_id = b.patient_id AND day BETWEEN start_date AND last_date
    WHERE day <= DATE '2024-01-31'
    GROUP BY ALL
), changes AS (
    SELECT * FROM responsible
    QUALIFY practice_id IS DISTINCT FROM lag(practice_id) OVER (PARTITION BY patient_id ORDER BY day)
)
SELECT patient_id, row_number() OVER by_date::INT AS spell_no, practice_id, day AS from_date,
       coalesce(lead(day) OVER by_date - 1, DATE '2024-01-31') AS to_date
FROM changes
WINDOW by_date AS (PARTITION BY patient_id ORDER BY day)
