"""Shared Spark runtime utilities for sessions, filesystem access and intermediate tables."""
