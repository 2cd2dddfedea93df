"""Fleet-wide analyses across all applications: overviews, trends and export data quality."""
