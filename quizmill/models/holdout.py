"""Train/test splits shared by the models."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Behavioural models train on data before this time and predict outcomes from then on.
DEFAULT_CUTOFF = datetime(2025, 6, 1)

_TEST_SPLIT_MODULUS = 5


def assign_question_split(is_labelled: Column) -> Column:
    """Assign a fifth of the labelled questions to ``test`` and the rest to ``train``.

    Questions without a label get ``unlabelled``. The split depends only on the id, so it is stable
    as the table grows.
    """
    split = when(col("question_id") % _TEST_SPLIT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return when(is_labelled, split).otherwise("unlabelled")
