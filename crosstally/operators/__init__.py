"""Generic DataFrame transformations for categorical data."""
