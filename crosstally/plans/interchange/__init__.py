"""CSV ingestion of raw responses and CSV export of the encoded table."""
