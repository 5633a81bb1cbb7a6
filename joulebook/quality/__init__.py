"""Data quality checks. Parquet enforces no constraints, so each check returns its results as a DataFrame."""
