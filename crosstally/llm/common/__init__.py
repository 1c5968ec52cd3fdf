"""Shared utilities for corpus operators: text kernels, work tables, tiling and graph algorithms."""
