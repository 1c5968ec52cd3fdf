"""Cross-tabulations, rankings and trends for charts and dashboards."""
