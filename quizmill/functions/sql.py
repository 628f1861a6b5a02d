"""DuckDB equivalents of the Spark column expressions.

Each package has a ``sql`` module with a single-node SQL reference implementation over the input
tables. The Spark jobs do not use that SQL; the tests compare job output against it.
"""

CORRECT = "coalesce(alternativa_escolhida = alternativa_correta, false)"
BY_NAME = "lower(usuario) NULLS LAST, usuario"
OPTIONS = "('a', 'b', 'c', 'd')"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero to two decimal places."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    hundredths = (
        f"sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(({hundredths})::DECIMAL(18, 0) * 0.01)::DECIMAL(18, 2)"


def percent(part: str, total: str) -> str:
    """Build SQL for a percentage rounded to two decimal places."""
    return rounded_ratio(f"100 * ({part})", total)


def count_where(condition: str) -> str:
    """Build SQL that counts rows matching ``condition`` as a non-null 64-bit integer."""
    return f"count(*) FILTER ({condition})"


def parse_integer(text: str, sql_type: str) -> str:
    """Build SQL that parses optionally signed digits as an integer, or null if invalid."""
    return f"IF(regexp_full_match({text}, '[+-]?[0-9]+'), TRY_CAST({text} AS {sql_type}), NULL)"


def parse_answer_time(text: str) -> str:
    """Build SQL that parses a day-first string as a timestamp, or null if invalid."""
    pattern = r"(\d{1,2}| \d)/\d{1,2}/\d{4}[\t-\r ]+([01]?\d|2[0-3]):\d{1,2}"
    matches_format = (
        f"regexp_full_match({text}, '{pattern}') AND NOT contains({text}, '/0000')"
    )
    return f"IF({matches_format}, try_strptime({text}, '%d/%m/%Y %H:%M'), NULL)"


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the signed seconds from ``start`` to ``end``, truncating fractions."""
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


def path_key(*parts: str) -> str:
    """Build SQL that concatenates the parts with ``:``, or null if any part is null."""
    return " || ':' || ".join(f"{part}::VARCHAR" for part in parts)
