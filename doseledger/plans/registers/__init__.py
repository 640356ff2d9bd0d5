"""Patient identity and practice registration history."""
