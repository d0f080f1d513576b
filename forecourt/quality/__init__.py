"""Data quality checks on the source data and on how the loads change it."""
