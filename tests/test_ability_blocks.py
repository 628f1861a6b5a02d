"""The Rasch fit does not reshuffle attempts and is independent of their partitioning."""

import numpy as np
from pytest import approx

from quizmill.models.ability import fit_rasch
from quizmill.plans import bipartite
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import rows


def test_iterations_do_not_shuffle_attempts(spark, tmp_path, as_if_large, monkeypatch):
    monkeypatch.setattr(bipartite, "EDGES_PER_BLOCK", 2000)
    attempts = spark.range(20_000).selectExpr(
        "string(id DIV 10) AS usuario",
        "IF(id % 10 = 0, -1, pmod(xxhash64(id), 3000)) AS question_id",
        "pmod(hash(id), 2) AS score",
    )
    model, num_shuffled = count_shuffled_rows(
        spark, tmp_path, lambda: fit_rasch(attempts)
    )
    assert num_shuffled < 3 * 20_000

    params = {
        key: value for df in model for key, value in rows(df, df.columns[0], "value")
    }
    gradients = dict(params)
    for student, question, score in rows(attempts):
        error = 1 / (1 + np.exp(-params[student] - params[question])) - score
        gradients[student] += error
        gradients[question] += error
    assert gradients == approx(dict.fromkeys(gradients, 0), abs=0.005)
