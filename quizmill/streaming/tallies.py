"""Streaming aggregations over answers. Each micro-batch updates only the affected groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number

from quizmill.analytics.subjects import leaderboard_order
from quizmill.functions.times import start_of_hour
from quizmill.operators.grading import matches_answer_key
from quizmill.schemas import OPTIONS
from quizmill.sources.tables import read_table
from quizmill.streaming.hot_keys import deduplicate_stream, join_questions
from quizmill.streaming.job import AggregatingJob


class VoteTally(AggregatingJob):
    """Count votes per question for each of the four options and for null or invalid choices."""

    name = "vote_tally"
    columns = (
        "question_id bigint, votes_a bigint, votes_b bigint, votes_c bigint, votes_d bigint, "
        "votes_other bigint, total_votos bigint"
    )
    key = ("question_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        choice = col("alternativa_escolhida")
        return (
            stream.filter("question_id IS NOT NULL")
            .groupBy("question_id")
            .agg(
                *(
                    count_if(choice == option).alias(f"votes_{option}")
                    for option in OPTIONS
                ),
                count_if(choice.isNull() | ~choice.isin(*OPTIONS)).alias("votes_other"),
                count("*").alias("total_votos"),
            )
        )


class Leaderboard(AggregatingJob):
    """Count answers and solved questions per student, and publish the top ``size`` students.

    ``solved`` never decreases, so the only candidates for the next leaderboard are students at or
    above the current cutoff and those updated by the batch. No other students are read.
    """

    name = "student_totals"
    columns = "usuario string, solved bigint, total_respostas bigint"
    key = ("usuario",)

    def __init__(
        self, questions: DataFrame, output_dir: str | None = None, size: int = 100
    ):
        super().__init__(questions.sparkSession, output_dir)
        self._keys = questions.select("question_id", "alternativa_correta")
        self._size = size
        self._contenders = self.output.table("contenders", self.columns)
        self._board = self.output.table("leaderboard", f"{self.columns}, place int")

    def prepare(self, stream: DataFrame) -> DataFrame:
        required_cols = ["id", "usuario", "alternativa_escolhida"]
        answers = join_questions(
            stream.filter("usuario IS NOT NULL"), self._keys, "inner", required_cols
        )
        solved = deduplicate_stream(
            answers.filter(matches_answer_key()).select("usuario", "question_id")
        )
        return (
            answers.select("usuario", "id")
            .unionByName(solved, allowMissingColumns=True)
            .groupBy("usuario")
            .agg(
                count("question_id").alias("solved"),
                count("id").alias("total_respostas"),
            )
        )

    def store(self, batch: DataFrame, load_id: str) -> None:
        changed = self.upsert_groups(batch, load_id).filter("solved > 0")
        unchanged = self._contenders.read().join(changed, "usuario", "left_anti")
        students = unchanged.unionByName(changed)
        top_by_solved = students.orderBy(desc("solved")).limit(self._size)
        cutoff = top_by_solved.agg(F.min("solved")).scalar()
        candidates = self._contenders.replace(
            students.filter(col("solved") >= cutoff), load_id
        )

        top_students = candidates.orderBy(*leaderboard_order()).limit(self._size)
        rank = row_number().over(Window.orderBy(*leaderboard_order()))
        self._board.replace(top_students.withColumn("place", rank), load_id)

    def result(self) -> DataFrame:
        return self._board.read()


class HourlyActivity(AggregatingJob):
    """Count answers, correct answers and distinct students per hour and subject.

    Answers to unknown questions are grouped under a null subject.
    """

    name = "hourly_activity"
    columns = (
        "hour_start timestamp_ntz, assunto string, total_respostas bigint, acertos bigint, "
        "students bigint"
    )
    key = ("hour_start", "assunto")

    def __init__(self, questions: DataFrame, output_dir: str | None = None):
        super().__init__(questions.sparkSession, output_dir)
        self._keys = questions.select("question_id", "alternativa_correta", "assunto")

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamped = stream.filter("datahora IS NOT NULL")
        timestamped = timestamped.withColumn(
            "hour_start", start_of_hour(col("datahora"))
        )
        required_cols = ["hour_start", "usuario", "alternativa_escolhida"]
        answers = join_questions(timestamped, self._keys, "left", required_cols)
        distinct_students = deduplicate_stream(answers.select(*self.key, "usuario"))
        return (
            answers.select(*self.key, matches_answer_key().alias("correct"))
            .unionByName(distinct_students, allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(
                count("correct").alias("total_respostas"),
                count_if("correct").alias("acertos"),
                count("usuario").alias("students"),
            )
        )


def run_stream_vote_tally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Maintain running vote counts per question and option."""
    return VoteTally(spark, output_dir).follow(
        data_dir, "answers", continuous=continuous
    )


def run_stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 100,
    continuous: bool = False,
) -> DataFrame:
    """Maintain a live leaderboard of the students who solved the most questions."""
    job = Leaderboard(read_table(spark, data_dir, "questions"), output_dir, size)
    return job.follow(data_dir, "answers", continuous=continuous)


def run_stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    continuous: bool = False,
) -> DataFrame:
    """Maintain hourly activity counts per subject, updating past hours when late answers arrive."""
    job = HourlyActivity(read_table(spark, data_dir, "questions"), output_dir)
    return job.follow(data_dir, "answers", continuous=continuous)
