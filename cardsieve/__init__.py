"""Load, clean, profile and score card transactions on Apache Spark."""
