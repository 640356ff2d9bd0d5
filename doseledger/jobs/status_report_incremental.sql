-- uses: changed_observations AS observation, changed_register AS patient_identifiable, vaccination_status_report
FROM vaccination_status_report
