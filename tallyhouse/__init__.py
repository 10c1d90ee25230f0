"""A Spark warehouse for package-registry data: loading, data quality and analysis."""

__version__ = "0.1.0"
