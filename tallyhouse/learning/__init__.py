"""Machine learning models trained on historical registry data and evaluated on a time-based holdout."""
