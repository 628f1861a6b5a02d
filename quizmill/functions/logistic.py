"""Sigmoid and log-odds column expressions used by the models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, greatest, least, lit, log


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def smoothed_log_odds(successes_col: str, trials_col: str) -> Column:
    """Compute log-odds from count columns, smoothed by adding two successes and two failures."""
    return log((col(successes_col) + 2) / (col(trials_col) - col(successes_col) + 2))


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to the range ``[-limit, limit]``."""
    return greatest(least(value, lit(limit)), lit(-limit))
