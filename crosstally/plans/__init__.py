"""Questionnaire queries and jobs, composed from the operators.

Each query takes a SparkSession and a data directory and returns a DataFrame. Queries that write
files also take ``output_dir``, which defaults to a scratch directory kept until the application
exits. A ``.sql`` file next to a query holds the DuckDB equivalent, used as an independent check.
"""
