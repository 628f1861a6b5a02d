"""Logistic regression on a few numeric columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit


def classify(
    df: DataFrame, is_training: Column, features: Sequence[Column], classes: int
) -> DataFrame:
    """Fit a model of ``label`` (0 to ``classes - 1``) on the training rows and score all rows.

    Adds the class probabilities, ``chances``, and the predicted class, ``best``. Without training
    rows the probabilities are uniform. ``df`` is evaluated several times, so it should be cheap to
    compute.
    """
    if df.filter(is_training).isEmpty():
        return df.withColumns({"chances": lit([1 / classes] * classes), "best": lit(0)})
    assembled = df.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        assembled.filter(is_training)
    )
    return model.transform(assembled).select(
        *df.columns,
        vector_to_array(col("probability")).alias("chances"),
        col("prediction").cast("int").alias("best"),
    )
