"""Warehouse storage: replace snapshots, extend the download history and query both."""
