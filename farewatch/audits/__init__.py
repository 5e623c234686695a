"""Data quality audits for each pipeline stage: missing, invalid or merged data, and drift."""
