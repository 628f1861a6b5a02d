"""Load, grade and analyse multiple-choice quiz data with Apache Spark."""

__version__ = "0.1.0"
