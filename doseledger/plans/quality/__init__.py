"""Data quality checks for the input tables and the reports built from them."""
