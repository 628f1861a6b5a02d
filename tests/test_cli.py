from datetime import datetime
from pathlib import Path

from quizmill import cli
from quizmill.sources.tables import read_table
from tests.support.tables import rows


def test_options_are_derived_from_job_parameters():
    argv = ["stream_leaderboard", "in", "--size", "3", "--continuous"]
    options = cli.build_parser().parse_args(argv)
    assert (options.size, options.continuous, options.output_dir) == (3, True, None)


def test_job_writes_tables_and_saves_result(spark, awkward_dir, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    result_dir = str(tmp_path / "result")
    path_args = [awkward_dir, "--output-dir", warehouse_dir, "--save-as", result_dir]
    cli.main(["drain_questions", *path_args, "--load-time", "2040-01-02 03:04"])
    result_rows = rows(spark.read.parquet(result_dir), "question_id", "criado_em")
    assert datetime(2040, 1, 2, 3, 4) in dict(result_rows).values()
    table_rows = rows(
        read_table(spark, warehouse_dir, "questions"), "question_id", "criado_em"
    )
    assert sorted(result_rows) == sorted(table_rows)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
