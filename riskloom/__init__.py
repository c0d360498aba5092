"""Credit-risk feature engineering, scoring and monitoring on Apache Spark."""

__version__ = "0.1.0"
