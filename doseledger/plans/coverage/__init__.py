"""Population-level coverage, timeliness and activity metrics."""
