import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quizmill.functions import times
from quizmill.functions.keys import split_path_key
from quizmill.functions.parsing import parse_answer_time, parse_integer
from quizmill.functions.ratios import percent, ratio_sort_keys, rounded_ratio
from quizmill.schemas import ANSWER, QUESTION
from tests.support.tables import rows


def round_to_two_decimals(value: Fraction) -> Decimal:
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value > 0 else -hundredths) / 100


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(rows(df.select("text", column_fn(col("text")))))


def test_percent_is_exact_for_every_small_fraction(spark):
    df = spark.range(1, 321).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for denominator, numerator, result in rows(
        df.select("*", percent("part", "whole"))
    ):
        assert result == round_to_two_decimals(Fraction(100 * numerator, denominator))


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 2**63 - 1)),
        min_size=50,
    )
)
def test_rounded_ratio_is_exact_for_large_and_negative_numbers(spark, pairs):
    df = spark.createDataFrame([*pairs, (-1, 200), (100, 20001)], "n long, d long")
    for numerator, denominator, result in rows(df.select("*", rounded_ratio("n", "d"))):
        assert result == round_to_two_decimals(Fraction(numerator, denominator))


def test_ratio_with_zero_denominator_is_null(spark):
    assert rows(spark.range(1).select(percent("id", "id"))) == [(None,)]


def test_ratio_sort_keys_distinguish_ratios_that_are_equal_as_doubles(spark):
    big = 10**17
    pairs = [(big, big + 1), (big - 1, big), (-big, big + 1), (-big + 1, big)]
    pairs += [(0, 5), (-7, 2), (3, 1)]
    sorted_df = spark.createDataFrame(pairs, "n long, d long").orderBy(
        *ratio_sort_keys("n", "d")
    )
    assert rows(sorted_df) == sorted(pairs, key=lambda pair: Fraction(*pair))


def test_parse_answer_time(spark):
    timestamp = datetime(2024, 2, 3, 8, 5)
    expected = {
        "03/02/2024 08:05": timestamp,
        "3/2/2024 8:5": timestamp,
        " 3/02/2024 08:05": timestamp,
        "03/02/2024 \t\n 08:05": timestamp,
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "02/01/0001 00:00": datetime(1, 1, 2),
        "29/02/1900 08:05": None,
        "03/02/2024 24:00": None,
        "03/02/2024 08:60": None,
        "00/02/2024 08:05": None,
        "03/02/0000 08:05": None,
        "03/02/24 08:05": None,
        "03/02/2024 08:05:09": None,
        " 03/02/2024 08:05": None,
        "03/02/2024 08:05 ": None,
        "03/02/2024 08:05\n": None,
        "03/02/2024\N{NO-BREAK SPACE}08:05": None,
        "\N{ARABIC-INDIC DIGIT THREE}/02/2024 08:05": None,
        "2024-02-03 08:05": None,
        "": None,
        None: None,
    }
    assert apply_to_texts(spark, parse_answer_time, expected) == expected


def test_parse_integer(spark):
    expected = {
        "007": 7,
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
    }
    expected |= dict.fromkeys(["", "-", "7\n", "1e3", "1_000", "0x7"])
    assert (
        apply_to_texts(spark, lambda text: parse_integer(text, "int"), expected)
        == expected
    )


def test_split_path_key_accepts_only_canonical_paths(spark):
    answers = {
        "ana:7:2": ("ana", 7, 2),
        "a:b\n:-7:0": ("a:b\n", -7, 0),
        ":7:2": ("", 7, 2),
    }
    answers |= dict.fromkeys(
        ["7:2", "ana:07:2", "ana:7:2 ", "ana:7:2147483648", "", None]
    )
    assert (
        apply_to_texts(spark, lambda path: split_path_key(ANSWER, path), answers)
        == answers
    )
    ids = {"7": (7,), "07": None, "+7": None, "7 ": None, "-0": None}
    assert (
        apply_to_texts(spark, lambda path: split_path_key(QUESTION, path), ids) == ids
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    before_dst = times.timestamp_or_now(datetime(2025, 3, 9, 1, 59, 0, 900_000))
    in_dst_gap = times.timestamp_or_now(datetime(2025, 3, 9, 2, 30, 10))
    result_df = spark.range(1).select(
        times.seconds_between(before_dst, in_dst_gap),
        times.seconds_between(in_dst_gap, before_dst),
        times.start_of_minute(in_dst_gap),
        times.start_of_hour(in_dst_gap),
        times.start_of_week(in_dst_gap),
    )
    assert rows(result_df) == [
        (
            1869,
            -1869,
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 3, 9, 2),
            date(2025, 3, 3),
        )
    ]
