"""Readers for CSV dumps, daily download archives and Parquet exports."""
