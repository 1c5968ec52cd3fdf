"""Exact and approximate profiling of the responses, including the impact of cleaning."""
