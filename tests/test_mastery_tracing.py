"""The mastery fit processes short sequences directly, which is much cheaper than using matrices."""

import numpy as np
from pytest import approx

from quizmill.models import mastery, mastery_fit
from tests.support.records import stored_answers, stored_questions
from tests.support.tables import make_dataframe
from tests.test_models import mean_log_loss


def test_short_sequences_are_fitted_without_per_answer_matrices(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a short sequence was expanded into matrices")

    monkeypatch.setattr(mastery_fit, "_attempt_factors", fail_if_called)
    rng = np.random.default_rng(2)
    subject_offsets = {"algebra": 0, "music": 100}
    histories = {
        subject: [rng.random(length) < 0.6 for length in rng.integers(1, 60, 40)]
        for subject in subject_offsets
    }
    questions, attempts = [], []
    for subject, offset in subject_offsets.items():
        questions += stored_questions(
            dict.fromkeys(range(offset, offset + 60), "a"), assunto=subject
        )
        attempts += [
            (f"s{student}", offset + step, 1, "a" if correct else "b", step)
            for student, history in enumerate(histories[subject])
            for step, correct in enumerate(history)
        ]
    fits = mastery_fit.fit_mastery_model(
        make_dataframe(spark, "questions", questions),
        make_dataframe(spark, "answers", stored_answers(*attempts)),
    ).collect()

    assert sorted(fit.assunto for fit in fits) == list(subject_offsets)
    for fit in fits:
        sequences = histories[fit.assunto]
        assert fit.log_loss == approx(mean_log_loss(sequences, fit), rel=1e-9)
        assert fit.default_log_loss == approx(
            mean_log_loss(sequences, mastery.DEFAULT_RATES), rel=1e-9
        )
