-- uses: observation_merge AS observation, series_status_report
FROM series_status_report
