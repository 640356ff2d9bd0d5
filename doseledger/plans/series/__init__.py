"""Series-level processing, in which rules with the same vaccine name are evaluated together.

Patients and observations are deduplicated, and a wrong product is attributed to the intended series.
The outreach, planning, coverage and model jobs all build on this package.
"""
