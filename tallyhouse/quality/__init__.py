"""Schema contracts, constraints, data tests and source freshness."""
