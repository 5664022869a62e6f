"""ETL from raw logs to daily facts: user activity, slices, first-seen times and data quality."""
