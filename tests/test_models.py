"""Test exact models against Python reference implementations and the rest by holdout accuracy."""

import math
from collections import Counter, defaultdict
from dataclasses import asdict
from statistics import fmean, mode

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when
from pytest import approx

from quizmill.functions.times import timestamp_or_now
from quizmill.models import (
    ability,
    consensus,
    dropout,
    labels,
    mastery,
    mastery_fit,
    segments,
)
from quizmill.models.first_attempt import (
    predict_first_attempt,
    run_predict_first_attempt,
)
from quizmill.models.holdout import DEFAULT_CUTOFF
from quizmill.models.recommendations import run_recommend_questions
from quizmill.operators.sql import FIRST_ATTEMPTS, SCORED_ANSWERS
from quizmill.schemas import OPTIONS
from quizmill.session import scoped_settings
from quizmill.sources.tables import read_quiz
from tests.support.records import stored_answers, stored_questions
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    query,
    rows,
    write_data_dir,
)


def query_first_attempts(data_dir, columns, clauses=""):
    return query(data_dir, f"SELECT {columns} FROM ({FIRST_ATTEMPTS}) {clauses}")[1]


def solve_rasch(attempts):
    """Fit a Rasch model with full Newton steps over all parameters. Only feasible for small data."""
    pairs = [
        (("student", name), ("question", str(question)))
        for name, question, _ in attempts
    ]
    index = {
        entity: n
        for n, entity in enumerate({entity for pair in pairs for entity in pair})
    }
    design = np.zeros((len(attempts), len(index)))
    for row, (student, question) in zip(design, pairs):
        row[index[student]], row[index[question]] = 1, -1
    outcomes = np.array([correct for *_, correct in attempts])
    params = np.zeros(len(index))
    for _ in range(8):
        probs = 1 / (1 + np.exp(-design @ params))
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(len(index))
        params -= np.linalg.solve(hessian, design.T @ (probs - outcomes) + params)
    counts = np.abs(design).sum(axis=0)
    successes = outcomes @ np.abs(design)
    return {
        entity: (counts[n], successes[n], math.exp(params[n]))
        for entity, n in index.items()
    }


def check_abilities(spark, data_dir):
    expected = solve_rasch(
        query_first_attempts(data_dir, "usuario, question_id, correct")
    )
    result = ability.run_ability_and_difficulty(spark, data_dir).collect()
    assert len(result) == len(expected)
    for kind, entity, *fitted in result:
        attempts, successes, odds = expected[kind, entity]
        assert fitted == [attempts, successes, approx(odds, rel=0.01)]


def test_abilities_are_within_one_percent_of_optimum(spark, data_dir):
    check_abilities(spark, data_dir)


def test_ability_fit_handles_cohorts_with_disjoint_questions(spark, tmp_path):
    rng = np.random.default_rng(0)
    attempts = [
        (
            f"s{offset + student}",
            offset + question,
            1,
            "a" if rng.random() < rate else "b",
            0,
        )
        for offset, rate in [(0, 0.8), (100, 0.3)]
        for student in range(60)
        for question in range(40)
    ]
    questions = stored_questions(dict.fromkeys(range(200), "a"))
    data_dir = write_data_dir(
        tmp_path, questions=questions, answers=stored_answers(*attempts)
    )
    check_abilities(spark, data_dir)


def test_ability_fit_raises_if_not_converged(spark):
    attempts = spark.range(40).selectExpr(
        "id % 4 usuario", "id DIV 4 question_id", "1 score"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        ability.fit_rasch(attempts, max_iterations=1)


def test_consensus_matches_ten_reference_iterations(spark, data_dir):
    attempts = query_first_attempts(
        data_dir, "usuario, question_id, alternativa_escolhida, correct"
    )
    votes = [(student, option) for student, *option in attempts if option[1] in OPTIONS]
    weights = defaultdict(lambda: 1.0)
    for _ in range(10):
        option_weights, total_weights, agreement = (
            Counter(),
            Counter(),
            defaultdict(list),
        )
        for student, option in votes:
            option_weights[tuple(option)] += weights[student]
            total_weights[option[0]] += weights[student]
        support = {
            option: weight / total_weights[option[0]]
            for option, weight in option_weights.items()
        }
        for student, option in votes:
            agreement[student].append(support[tuple(option)])
        weights = {student: fmean(shares) for student, shares in agreement.items()}
    counts = Counter(tuple(option) for _, option in votes)
    expected = [
        (*option[:2], counts[option], support[option], option[2]) for option in counts
    ]
    assert_same_rows(
        rows(consensus.run_consensus_answer_key(spark, data_dir)), expected
    )


def trace_mastery(data_dir, rates=mastery.DEFAULT_RATES):
    p_mastery, counts = {}, Counter()
    clauses = "WHERE datahora IS NOT NULL AND assunto IS NOT NULL ORDER BY datahora, id"
    for student, subject, correct in query_first_attempts(
        data_dir, "usuario, assunto, correct", clauses
    ):
        prior = p_mastery.get((student, subject), rates.prior)
        posterior = prior * (1 - rates.slip if correct else rates.slip)
        posterior /= posterior + (1 - prior) * (
            rates.guess if correct else 1 - rates.guess
        )
        p_mastery[student, subject] = (
            posterior * (1 - rates.forget) + (1 - posterior) * rates.learn
        )
        counts[student, subject] += 1
    return [(*key, counts[key], prob) for key, prob in p_mastery.items()]


def test_mastery_matches_sequential_updates(spark, data_dir):
    assert_same_rows(
        rows(mastery.run_subject_mastery(spark, data_dir)), trace_mastery(data_dir)
    )


def test_mastery_is_independent_of_block_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(mastery, "BLOCK_SIZE", 2)
    result = mastery.run_subject_mastery(spark, awkward_dir)
    assert_same_rows(rows(result), trace_mastery(awkward_dir))


def test_mastery_handles_very_long_history(spark, tmp_path):
    choices = np.random.default_rng(0).choice(["a", "b"], 10_000)
    data_dir = write_data_dir(
        tmp_path,
        questions=stored_questions(dict.fromkeys(range(len(choices)), "a")),
        answers=stored_answers(
            *(("guest", n, 1, choice, n) for n, choice in enumerate(choices))
        ),
    )
    assert_same_rows(
        rows(mastery.run_subject_mastery(spark, data_dir)), trace_mastery(data_dir)
    )


def test_mastery_fit_recovers_true_rates_and_tracing_uses_them(spark, tmp_path):
    true_rates = mastery.MasteryRates(
        prior=0.15, learn=0.2, forget=0.06, guess=0.35, slip=0.05
    )
    rng = np.random.default_rng(0)
    mastered = rng.random(3000) < true_rates.prior
    attempts = []
    for step in range(20):
        outcomes = rng.random(len(mastered)) < np.where(
            mastered, 1 - true_rates.slip, true_rates.guess
        )
        attempts += [
            (f"s{n}", step, 1, "a" if correct else "b", step)
            for n, correct in enumerate(outcomes)
        ]
        mastered = rng.random(len(mastered)) < np.where(
            mastered, 1 - true_rates.forget, true_rates.learn
        )
    questions = stored_questions(dict.fromkeys(range(20), "a"))
    data_dir = write_data_dir(
        tmp_path, questions=questions, answers=stored_answers(*attempts)
    )

    fit = mastery_fit.run_fit_mastery_model(
        spark, data_dir, str(tmp_path / "rates")
    ).first()
    rates = {name: fit[name] for name in mastery.RATE_NAMES}
    assert fit.attempts == len(attempts)
    assert rates == approx(asdict(true_rates), abs=0.04)
    result = mastery.run_subject_mastery(
        spark, data_dir, rates_dir=str(tmp_path / "rates")
    )
    assert_same_rows(
        rows(result), trace_mastery(data_dir, mastery.MasteryRates(**rates))
    )


def mean_log_loss(histories, rates):
    losses = []
    for history in histories:
        p_mastery = rates.prior
        for correct in history:
            p_joint = p_mastery * (1 - rates.slip if correct else rates.slip)
            likelihood = p_joint + (1 - p_mastery) * (
                rates.guess if correct else 1 - rates.guess
            )
            p_mastery = (
                p_joint / likelihood * (1 - rates.forget)
                + (1 - p_joint / likelihood) * rates.learn
            )
            losses.append(-math.log(likelihood))
    return fmean(losses)


def test_long_history_is_fitted_as_one_sequence_for_any_block_size(
    spark, tmp_path, monkeypatch
):
    rng, histories = np.random.default_rng(1), []
    for length in (20_000, 30, 7, 1):
        mastered = np.cumsum(rng.random(length) < 0.05) % 2
        histories.append(rng.random(length) < np.where(mastered, 0.9, 0.3))
    attempts = [
        (f"s{student}", step, 1, "a" if correct else "b", step)
        for student, history in enumerate(histories)
        for step, correct in enumerate(history)
    ]
    questions = stored_questions(dict.fromkeys(range(20_000), "a"))
    data_dir = write_data_dir(
        tmp_path, questions=questions, answers=stored_answers(*attempts)
    )

    fit = mastery_fit.run_fit_mastery_model(spark, data_dir).first()
    assert fit.log_loss == approx(mean_log_loss(histories, fit), rel=1e-9)
    assert fit.default_log_loss == approx(
        mean_log_loss(histories, mastery.DEFAULT_RATES), rel=1e-9
    )
    assert fit.prior < mastery.DEFAULT_RATES.prior

    monkeypatch.setattr(mastery, "BLOCK_SIZE", 2)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert mastery_fit.run_fit_mastery_model(spark, data_dir).first()[1:] == approx(
            fit[1:]
        )


def test_mastery_fit_raises_if_not_converged(spark, awkward_dir):
    with pytest.raises(RuntimeError, match="did not converge"):
        mastery_fit.fit_mastery_model(*read_quiz(spark, awkward_dir), max_passes=1)


def test_fitted_log_loss_does_not_exceed_default_log_loss(spark, data_dir):
    attempt_counts = Counter()
    for _, subject, count, _ in trace_mastery(data_dir):
        attempt_counts[subject] += count
    fits = mastery_fit.run_fit_mastery_model(spark, data_dir).collect()
    assert {fit.assunto: fit.attempts for fit in fits} == attempt_counts
    for fit in fits:
        assert fit.log_loss <= fit.default_log_loss
        assert all(0 < fit[name] < 1 for name in mastery.RATE_NAMES)


def log_loss(pairs):
    return -fmean(math.log(prob if correct else 1 - prob) for correct, prob in pairs)


def test_first_attempt_predictions_beat_success_rate_baseline(spark, sample_dir):
    result = run_predict_first_attempt(spark, sample_dir)
    columns = "id, usuario, question_id, correct"
    holdout = query_first_attempts(
        sample_dir, columns, f"WHERE datahora >= '{DEFAULT_CUTOFF}'"
    )
    assert_same_rows(rows(result.drop("probability")), holdout)
    train = query_first_attempts(
        sample_dir, "correct", f"WHERE datahora < '{DEFAULT_CUTOFF}'"
    )
    success_rate = fmean(correct for (correct,) in train)
    baseline = log_loss((correct, success_rate) for *_, correct in holdout)
    assert log_loss(rows(result, "is_correct", "probability")) < 0.92 * baseline


def test_dropout_risk_is_higher_for_students_who_drop_out(spark, sample_dir):
    result = dropout.run_predict_student_dropout(spark, sample_dir).collect()
    _, expected = query(
        sample_dir,
        """SELECT usuario,
            count(*) FILTER (datahora >= '2025-05-04' AND datahora < '2025-06-01') AS recent,
            count(*) FILTER (datahora >= '2025-06-01' AND datahora < '2025-06-29') = 0
        FROM answers WHERE usuario IS NOT NULL GROUP BY ALL HAVING recent > 0""",
    )
    assert_same_rows([row[:3] for row in result], expected)
    dropout_scores = [row.risk for row in result if row.dropped_out]
    retained_scores = [row.risk for row in result if not row.dropped_out]
    assert np.greater.outer(dropout_scores, retained_scores).mean() > 0.65


def test_post_cutoff_data_does_not_leak_into_predictions(spark, awkward_dir):
    questions, answers = read_quiz(spark, awkward_dir)
    before_cutoff = col("datahora") < timestamp_or_now(DEFAULT_CUTOFF)
    choice = when(before_cutoff, col("alternativa_escolhida")).otherwise("a")
    masked_answers = answers.withColumn("alternativa_escolhida", choice)
    for model, altered_answers, columns in [
        (predict_first_attempt, masked_answers, ("id", "probability")),
        (
            dropout.predict_student_dropout,
            answers.filter(before_cutoff),
            ("usuario", "risk"),
        ),
    ]:
        original = rows(model(questions, answers), *columns)
        assert original and all(0 <= prob <= 1 for _, prob in original)
        assert_same_rows(rows(model(questions, altered_answers), *columns), original)


def gain_over_majority_baseline(result, label, predicate=lambda row: True):
    majority_label = mode(row[label] for row in result if row.subset == "train")
    test_rows = [row for row in result if row.subset == "test" and predicate(row)]
    assert len(test_rows) >= 50
    return fmean(
        (row.predicted == row[label]) - (majority_label == row[label])
        for row in test_rows
    )


def test_difficulty_predictions_beat_majority_baseline(spark, sample_dir):
    result = labels.run_predict_question_difficulty(spark, sample_dir).collect()
    _, expected = query(
        sample_dir,
        """SELECT question_id, dificuldade, count(DISTINCT usuario)
        FROM questions LEFT JOIN answers USING (question_id) GROUP BY ALL""",
    )
    assert_same_rows([row[:3] for row in result], expected)
    assert (
        gain_over_majority_baseline(
            result, "dificuldade", lambda row: row.students >= 10
        )
        > 0.15
    )


def test_subject_predictions_beat_majority_baseline(spark, sample_dir):
    result = labels.run_classify_question_subject(spark, sample_dir).collect()
    assert gain_over_majority_baseline(result, "assunto") > 0.5


@pytest.mark.parametrize("label", ["dificuldade", "assunto"])
def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, label):
    questions, answers = read_quiz(spark, awkward_dir)

    def predict(df):
        if label == "assunto":
            return rows(
                labels.classify_question_subject(df), "question_id", "predicted"
            )
        return rows(
            labels.predict_question_difficulty(df, answers), "question_id", "predicted"
        )

    original = predict(questions)
    assert len(original) == questions.count() and all(
        predicted for _, predicted in original
    )
    relabelled = questions.withColumn(
        label, expr(f"IF(question_id % 5 = 0, 'alta', {label})")
    )
    assert_same_rows(predict(relabelled), original)


def answered(data_dir, comparison):
    statement = f"""SELECT usuario, list(DISTINCT question_id) FROM ({SCORED_ANSWERS})
        WHERE usuario IS NOT NULL AND datahora {comparison} '{DEFAULT_CUTOFF}' GROUP BY ALL"""
    return {
        student: set(questions) for student, questions in query(data_dir, statement)[1]
    }


def test_recommendations_are_complete_unseen_and_meet_popularity_baseline(
    spark, data_dir
):
    history = answered(data_dir, "<")
    holdout = answered(data_dir, ">=")
    popularity = Counter(
        question for questions in history.values() for question in questions
    )
    by_popularity = sorted(
        popularity, key=lambda question: (-popularity[question], question)
    )
    recommended = defaultdict(dict)
    for student, rank, question in rows(run_recommend_questions(spark, data_dir)):
        recommended[student][question] = rank

    assert recommended.keys() <= history.keys()
    hits = baseline_hits = 0
    for student, seen in history.items():
        candidates = [question for question in by_popularity if question not in seen]
        assert recommended[student].keys() <= set(candidates)
        assert sorted(recommended[student].values()) == list(
            range(1, len(candidates[:10]) + 1)
        )
        hits += not holdout.get(student, set()).isdisjoint(recommended[student])
        baseline_hits += not holdout.get(student, set()).isdisjoint(candidates[:10])
    assert hits >= baseline_hits


def test_segments_have_exact_features_and_form_compact_clusters(spark, sample_dir):
    result = segments.run_cluster_students(spark, sample_dir).collect()
    _, expected = query(
        sample_dir,
        f"""SELECT usuario, avg(correct::INT), 1 - count(DISTINCT question_id) / count(*),
            count(DISTINCT datahora) / count(*)
        FROM ({SCORED_ANSWERS}) WHERE usuario IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows([row[:4] for row in result], expected)
    points = np.array([row[1:4] for row in result])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assignments = np.array([row.segment for row in result])
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[assignments]) ** 2).sum() < 0.5 * (points**2).sum()
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == assignments).mean() > 0.95


@pytest.mark.parametrize("students", [0, 1, 2])
def test_models_handle_empty_and_minimal_input(spark, students):
    ids = range(1, students + 1)
    answer_key = dict.fromkeys(ids, "a")
    questions = make_dataframe(
        spark, "questions", stored_questions(answer_key, dificuldade="alta")
    )
    three_weeks_ago = -3 * 7 * 24 * 60
    attempts = [
        (f"s{n}", n, 1, "ab"[n - 1], time)
        for n in ids
        for time in [0, three_weeks_ago][:n]
    ]
    answers = make_dataframe(spark, "answers", stored_answers(*attempts))
    for result in (
        dropout.predict_student_dropout(questions, answers),
        labels.predict_question_difficulty(questions, answers),
        labels.classify_question_subject(questions),
        segments.cluster_students(questions, answers),
    ):
        assert len(result.dropna().collect()) == students
    assert predict_first_attempt(questions, answers).isEmpty()
