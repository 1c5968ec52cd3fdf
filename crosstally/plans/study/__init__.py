"""The study's fourteen chart-ready analyses and the job that runs them."""
