"""Clean, profile and model public-health survey estimates on Apache Spark."""

__version__ = "0.1.0"
