"""Read exports from tables and CSV files, and write results."""
