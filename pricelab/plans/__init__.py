"""Composite analyses built from the operators, and the jobs that run them
over a folder of Parquet tables."""
