"""The preprocessing pipeline from raw export to encoded table, and standalone cleaning steps."""
