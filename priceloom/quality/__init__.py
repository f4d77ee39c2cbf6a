"""Data quality audits for every pipeline stage, from search pages to the clean table."""
