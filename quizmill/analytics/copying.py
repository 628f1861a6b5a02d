"""Detect possible copying: students who repeatedly give the same wrong answer at the same time.

A naive self-join on wrong answers is quadratic when a whole class gives the same one. Two exact
filters prune the candidate pairs without false negatives.

*Prefix filtering* (Chaudhuri, Ganti and Kaushik, ICDE 2006). If two students share wrong answers on
three questions, the rarest shared one is, for both, no more frequent than their wrong answers on
two other questions. Only wrong answers in this prefix need to generate candidate pairs.

*Group splitting.* Those two students also share a second, more frequent wrong answer on another
question. Large groups are therefore split by a second wrong answer and paired within each subgroup.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quizmill.operators.grading import score_answers
from quizmill.plans.components import symmetrise_edges, connected_components
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize
from quizmill.schemas import OPTIONS
from quizmill.sources.tables import read_quiz

_WRONG_ANSWER_KEYS = ["question_id", "alternativa_escolhida", "datahora"]
STUDENTS_PER_BLOCK = 500
SMALL_CROWD = 8


def _find_shared_wrong_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each student's distinct shared wrong answers, with the student count in ``crowd``."""
    valid_questions = questions.filter(col("alternativa_correta").isin(*OPTIONS))
    valid_answers = answers.filter(col("alternativa_escolhida").isin(*OPTIONS))
    incorrect = score_answers(valid_questions, valid_answers).filter("NOT correct")
    wrong_answers = incorrect.select("usuario", *_WRONG_ANSWER_KEYS).dropna().distinct()
    group_sizes = (
        wrong_answers.groupBy(*_WRONG_ANSWER_KEYS)
        .agg(count("usuario").alias("crowd"))
        .filter("crowd > 1")
    )
    return lookup_join(wrong_answers, group_sizes, _WRONG_ANSWER_KEYS, "inner")


def _rank_wrong_answers_by_rarity(
    wrong_answers: DataFrame, min_shared: int
) -> DataFrame:
    """Return ``(usuario, total, mistake, proposes)``, where ``mistake`` sorts rarest first.

    ``total`` counts the student's shared wrong answers, and ``proposes`` flags those in the prefix.
    Students with shared wrong answers on fewer than ``min_shared`` questions are excluded.
    """
    wrong_answers = wrong_answers.select(
        "usuario", struct("crowd", *_WRONG_ANSWER_KEYS).alias("mistake")
    )
    per_question = wrong_answers.groupBy("usuario", "mistake.question_id").agg(
        F.max("mistake").alias("cutoff")
    )
    # Spark pushes the `row_number` limit down to each task before shuffling by student.
    row_number = F.row_number().over(
        Window.partitionBy("usuario").orderBy(desc("cutoff"))
    )
    cutoffs = per_question.withColumn("place", row_number).filter(
        col("place") == min_shared
    )
    totals = wrong_answers.groupBy("usuario").agg(count("*").alias("total"))
    with_cutoffs = lookup_join(
        wrong_answers, cutoffs.join(totals, "usuario"), ["usuario"], "inner"
    )
    return with_cutoffs.selectExpr(
        "usuario", "total", "mistake", "mistake <= cutoff AS proposes"
    )


def _filter_shared_keys(members: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose ``keys`` occur more than once and add their group's ``size``."""
    sizes = members.groupBy(*keys).agg(count("*").alias("size")).filter("size > 1")
    return materialize(
        lookup_join(members.select("usuario", "total", *keys), sizes, keys, "inner")
    )


def _generate_candidate_pairs(
    probe_members: DataFrame, all_members: DataFrame, keys: list[str]
) -> DataFrame:
    """Pair each of ``probe_members`` with every other member of the same group.

    ``usuario`` is the student with fewer shared wrong answers. Groups are salted into blocks to
    limit skew, so that no task pairs too many members.
    """
    num_blocks = ceil(col("size") / STUDENTS_PER_BLOCK)
    hashed_block = pmod(xxhash64("usuario"), num_blocks).alias("block")
    all_blocks = explode(sequence(lit(0), num_blocks - 1)).alias("block")
    student = struct("total", "usuario")
    salted_members = all_members.select(*keys, student.alias("other"), hashed_block)
    return (
        probe_members.select(*keys, student.alias("one"), all_blocks)
        .join(salted_members.hint("merge"), [*keys, "block"])
        .filter("one != other")
        .selectExpr(
            "least(one, other).usuario AS usuario",
            "greatest(one, other).usuario AS partner",
        )
    )


def _proposals(ranked: DataFrame, min_shared: int) -> DataFrame:
    """Generate candidate pairs, possibly with duplicates.

    Group splitting is skipped where it would not save work: for small groups, for members with at
    least as many wrong answers as the group has members (such as shared accounts), and where the
    subgroups would together produce at least as many pairs as the unsplit group.
    """
    members = _filter_shared_keys(ranked.filter("proposes"), ["mistake"])
    can_split = expr(f"{min_shared} > 1 AND size > {SMALL_CROWD} AND total < size")
    second_wrong_answers = (
        members.filter(can_split)
        .join(ranked.selectExpr("usuario", "mistake AS second"), "usuario")
        .filter("second > mistake AND second.question_id != mistake.question_id")
    )
    subgroup_members = _filter_shared_keys(second_wrong_answers, ["mistake", "second"])
    split_costs = subgroup_members.groupBy("mistake").agg(
        F.sum("size").alias("split_pairs")
    )
    dense_groups = (
        split_costs.join(members.select("mistake", "size").distinct(), "mistake")
        .filter("split_pairs >= size * size")
        .selectExpr("mistake", "true AS is_tight")
    )
    unsplit_probes = lookup_join(members, dense_groups, ["mistake"]).filter(
        ~can_split | col("is_tight")
    )
    split_probes = lookup_join(subgroup_members, dense_groups, ["mistake"], "left_anti")
    unsplit_pairs = _generate_candidate_pairs(unsplit_probes, members, ["mistake"])
    return unsplit_pairs.union(
        _generate_candidate_pairs(split_probes, subgroup_members, ["mistake", "second"])
    )


def shared_wrong_answer_pairs(
    questions: DataFrame, answers: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Find pairs of students who share a wrong answer on at least ``min_shared`` questions.

    A shared wrong answer is the same incorrect option at the same timestamp. Both the choice and
    the answer key must exactly match one of the four options.
    """
    ranked = materialize(
        _rank_wrong_answers_by_rarity(
            materialize(_find_shared_wrong_answers(questions, answers)), min_shared
        )
    )
    candidates = materialize(_proposals(ranked, min_shared).distinct())
    wrong_answers = ranked.select("usuario", "mistake")
    # Fan out only on the student with fewer wrong answers; a shared account is just semi-joined.
    return (
        candidates.join(wrong_answers, "usuario")
        .join(
            wrong_answers.toDF("partner", "mistake"),
            ["partner", "mistake"],
            "left_semi",
        )
        .select("usuario", "partner", "mistake.*")
        .groupBy(
            least("usuario", "partner").alias("usuario_a"),
            greatest("usuario", "partner").alias("usuario_b"),
        )
        .agg(
            count_distinct("question_id").alias("shared_questions"),
            F.min("datahora").alias("first_seen"),
            F.max("datahora").alias("last_seen"),
        )
        .filter(col("shared_questions") >= min_shared)
    )


def copying_groups(
    questions: DataFrame, answers: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Group suspicious pairs into connected components, each named by its minimum ``usuario``."""
    pairs = shared_wrong_answer_pairs(questions, answers, min_shared)
    edges = materialize(pairs.select("usuario_a", "usuario_b"))
    degrees = symmetrise_edges(edges).groupBy("node").agg(count("*").alias("links"))
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(members.join(degrees, "node"), groups, ["component"]).selectExpr(
        "node AS usuario", "group_name", "group_size", "links"
    )


def run_shared_wrong_answer_pairs(
    spark: SparkSession, data_dir: str, *, min_shared: int = 3
) -> DataFrame:
    """Find pairs of students who repeatedly give the same wrong answer at the same time."""
    return shared_wrong_answer_pairs(*read_quiz(spark, data_dir), min_shared)


def run_copying_groups(
    spark: SparkSession, data_dir: str, *, min_shared: int = 3
) -> DataFrame:
    """Cluster suspicious pairs of students into connected groups."""
    return copying_groups(*read_quiz(spark, data_dir), min_shared)
