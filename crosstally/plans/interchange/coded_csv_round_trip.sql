SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM markers) THEN COLUMNS(*) END FROM coded_responses
