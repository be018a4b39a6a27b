"""Runnable reports and jobs over a folder of Parquet tables."""
