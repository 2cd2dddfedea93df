"""Export ingestion: file validation, parsing into typed columns and quarantine of bad input."""
