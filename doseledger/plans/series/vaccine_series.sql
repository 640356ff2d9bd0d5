-- uses: series_rules
SELECT vaccine_id, series_id, vaccine_name, dose_number, dose_position, required_doses, opens_days, closes_days
FROM series_rules
