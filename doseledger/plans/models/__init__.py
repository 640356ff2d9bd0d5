"""Jobs that train models on vaccination histories.

The features have low cardinality, so the records are scanned once and aggregated into distinct feature
vectors with counts. Training iterates over these, so its cost is independent of the number of patients.
"""
