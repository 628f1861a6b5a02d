"""Question difficulty and subject prediction, used to impute and validate labels."""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from quizmill.functions.logistic import smoothed_log_odds
from quizmill.models.classifier import classify
from quizmill.models.holdout import assign_question_split
from quizmill.operators.attempts import RUN_KEY, get_first_attempts
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize
from quizmill.schemas import OPTION_TEXTS, OPTIONS
from quizmill.sources.tables import read_quiz, read_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The labels that authors use: low, medium and high.
DIFFICULTIES = ["baixa", "média", "alta"]

_WORD_PATTERN = r"[\p{L}\p{M}]+"
# Option text is less predictive than question text, and repeated words have diminishing returns.
_OPTION_WORD_WEIGHT = 0.25
_MAX_WORD_WEIGHT = 3.0
# Total pseudo-count for smoothing each subject's word counts towards the corpus frequencies.
_SMOOTHING_WORDS = 4000.0

WORDS_PER_BLOCK = 500_000


def _aggregate_first_attempts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count ``students`` and actual (``acertos``) and ``expected`` correct answers per question."""
    attempts = materialize(
        get_first_attempts(questions, answers).select(*RUN_KEY, "correct")
    )
    smoothed_accuracy = expr("(count_if(correct) + 2) / (count(*) + 4) AS strength")
    return (
        lookup_join(
            attempts, attempts.groupBy("usuario").agg(smoothed_accuracy), ["usuario"]
        )
        .groupBy("question_id")
        .agg(
            count("*").alias("students"),
            count_if("correct").alias("acertos"),
            F.sum("strength").alias("expected"),
        )
    )


def predict_question_difficulty(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Predict each question's difficulty from its actual versus expected first-attempt accuracy.

    If the answer key is not a valid option, incorrect answers are uninformative and are ignored.
    """
    log_odds_ratio = smoothed_log_odds("acertos", "students") - smoothed_log_odds(
        "expected", "students"
    )
    easiness = when(
        col("alternativa_correta").isin(*OPTIONS), log_odds_ratio
    ).otherwise(0.0)
    label = array_position(lit(DIFFICULTIES), col("dificuldade")) - 1
    features = materialize(
        questions.select("question_id", "dificuldade", "alternativa_correta")
        .join(_aggregate_first_attempts(questions, answers), "question_id", "left")
        .fillna(0, ["students", "acertos", "expected"])
        .withColumns(
            {
                "easiness": easiness,
                "label": label,
                "subset": assign_question_split(label >= 0),
            }
        )
    )
    scored = classify(
        features, col("subset") == "train", [col("easiness")], len(DIFFICULTIES)
    )
    predicted = get(lit(DIFFICULTIES), col("best")).alias("predicted")
    return scored.select("question_id", "dificuldade", "students", "subset", predicted)


def _word_weights(questions: DataFrame) -> DataFrame:
    """Return one row per question and distinct ``word``, with its ``weight`` in that question."""

    def tokenize(text: Column, weight: float) -> DataFrame:
        word = explode(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)).alias(
            "word"
        )
        return questions.select(
            "question_id", "taught", word, lit(weight).alias("weight")
        )

    return (
        tokenize(col("question_text"), 1.0)
        .unionByName(tokenize(concat_ws(" ", *OPTION_TEXTS), _OPTION_WORD_WEIGHT))
        .groupBy("question_id", "taught", "word")
        .agg(least(F.sum("weight"), lit(_MAX_WORD_WEIGHT)).alias("weight"))
    )


def _score_block(words: pa.Table, model: pa.Table) -> pa.Table:
    """Return the highest-scoring subject for each question in a block.

    ``model`` holds the model rows for the block's words. Ties go to the first subject by name.
    """
    vocabulary = pc.unique(model["word"])
    subject_names = pc.unique(model["subject"]).sort()
    words = words.filter(pc.is_in(words["word"], vocabulary))
    question_ids = pc.unique(words["question_id"])
    question_idx = pc.index_in(words["question_id"], question_ids).to_numpy()
    word_idx = pc.index_in(words["word"], vocabulary).to_numpy()
    weight = words["weight"].to_numpy()
    doc_length = np.bincount(question_idx, weight)

    model_subject_idx = pc.index_in(model["subject"], subject_names).to_numpy()
    model_word_idx = pc.index_in(model["word"], vocabulary).to_numpy()
    lift, prior, cost = (
        model[name].to_numpy() for name in ("lift", "prior", "cost_per_word")
    )
    rows_by_subject = np.split(
        np.argsort(model_subject_idx), np.bincount(model_subject_idx).cumsum()
    )[:-1]
    best_score = np.full(len(question_ids), -np.inf)
    best_subject = np.zeros(len(question_ids), int)
    for subject_idx, rows in enumerate(rows_by_subject):
        lifts = np.bincount(model_word_idx[rows], lift[rows], len(vocabulary))
        total_lift = np.bincount(question_idx, weight * lifts[word_idx])
        score = prior[rows[0]] + total_lift - doc_length * cost[rows[0]]
        is_better = (total_lift > 0) & (score > best_score)
        best_score[is_better], best_subject[is_better] = score[is_better], subject_idx
    return pa.table(
        {"question_id": question_ids, "subject": subject_names.take(best_subject)}
    )


def _predict_subjects(words: DataFrame, subject_counts: DataFrame) -> DataFrame:
    """Predict each question's ``subject`` with naive Bayes, among subjects it shares a word with.

    Questions are scored in blocks, and each block joins to the model once per distinct word.
    Joining every word occurrence would multiply the row count by the number of subjects.

    Smoothing towards the corpus frequencies keeps the sum sparse: it only needs the (word, subject)
    pairs seen in training. It also avoids over-predicting rare, misspelt labels.
    """
    word_counts = materialize(
        words.filter("taught IS NOT NULL")
        .groupBy("word", col("taught").alias("subject"))
        .agg(F.sum("weight").alias("uses"))
    )
    vocabulary = word_counts.groupBy("word").agg(F.sum("uses").alias("all_uses"))
    frequency = col("all_uses") / word_counts.agg(F.sum("uses")).scalar()
    lift = log1p(col("uses") / (frequency * _SMOOTHING_WORDS)).alias("lift")
    lifts = materialize(
        lookup_join(word_counts, vocabulary, ["word"]).select("word", "subject", lift)
    )
    cost_per_word = log1p(F.sum("uses") / _SMOOTHING_WORDS).alias("cost_per_word")
    subject_params = (
        word_counts.groupBy("subject")
        .agg(cost_per_word)
        .join(subject_counts, "subject")
    )
    subject_params = subject_params.selectExpr(
        "subject", "cost_per_word", "ln(examples) AS prior"
    )

    num_blocks = max(1, math.ceil(words.count() / WORDS_PER_BLOCK))
    block = pmod(xxhash64("question_id"), num_blocks).alias("block")
    block_words = words.filter("question_id IS NOT NULL").select(
        block, "question_id", "word", "weight"
    )
    # toDF assigns new column IDs; Spark rejects a cogroup whose sides share a column as ambiguous.
    block_vocabulary = (
        block_words.select("block", "word").distinct().toDF("block", "word")
    )
    model = block_vocabulary.join(
        lookup_join(lifts, subject_params, ["subject"]), "word"
    )
    schema = words.selectExpr("question_id", "taught AS subject").schema
    return (
        block_words.groupBy("block")
        .cogroup(model.groupBy("block"))
        .applyInArrow(_score_block, schema)
    )


def classify_question_subject(questions: DataFrame) -> DataFrame:
    """Predict each question's subject from its text and options using naive Bayes.

    The model is a DataFrame, so vocabulary size is not limited. Questions with no in-vocabulary
    words fall back to the most frequent subject.
    """
    split = questions.withColumn(
        "subset", assign_question_split(col("assunto") != "")
    ).withColumn("taught", expr("IF(subset = 'train', assunto, NULL)"))
    subject_counts = (
        split.filter("taught IS NOT NULL")
        .groupBy(col("taught").alias("subject"))
        .agg(count("*").alias("examples"))
    )
    predictions = _predict_subjects(materialize(_word_weights(split)), subject_counts)
    fallback_subject = subject_counts.agg(
        F.max(struct("examples", "subject"))["subject"]
    ).scalar()
    return split.join(predictions, "question_id", "left").select(
        "question_id",
        "assunto",
        "subset",
        coalesce("subject", fallback_subject).alias("predicted"),
    )


def run_predict_question_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a difficulty label for each question from student performance."""
    return predict_question_difficulty(*read_quiz(spark, data_dir))


def run_classify_question_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a subject for each question from its text."""
    return classify_question_subject(read_table(spark, data_dir, "questions"))
