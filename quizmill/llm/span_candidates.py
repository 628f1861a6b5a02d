"""Extract candidate PII spans and their features using built-in Spark SQL functions.

The *base* patterns are strict: any match that passes validation is PII. The other patterns are
permissive and may overlap, and a model classifies their matches.

Patterns are anchored to the start of a character run and use possessive quantifiers to prevent
backtracking. This does not change the matches, but keeps matching linear and avoids stack
overflows on very long runs.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    left,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quizmill.plans.projection import compute_once

KINDS = ("email", "ip", "card", "phone")
TEXT_KEY = ["doc_id", "text_hash"]

# Context keywords in four languages that indicate each PII kind or a non-PII number.
CUES = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write to",
        "courriel",
        "correo",
        "kontakt",
    ),
    "ip": ("ip", "host", "server", "client", "address", "adresse", "dirección"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NEGATIVE_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "tracking",
    "version",
    "build",
    "ref",
    "sku",
    "total",
    "price",
    "pages",
    "rechnung",
    "commande",
    "facture",
    "pedido",
)

_CONTEXT_CHARS = 32


class SpanPattern(NamedTuple):
    """A regex ``pattern`` that matches candidate spans of one ``kind``."""

    kind: str
    pattern: str
    is_base: bool = False


_EMAIL_LOCAL_PART = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_END_BOUNDARY = r"(?!\w|\.[0-9])"
_PHONE_PREFIXES = r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?)?"

SPAN_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
    ),
    SpanPattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_base=True),
    SpanPattern("card", r"[0-9](?:[ -]?[0-9])++", is_base=True),
    SpanPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_base=True),
    SpanPattern(
        "email", rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+"
    ),
    SpanPattern(
        "email",
        rf"(?i){_EMAIL_LOCAL_PART}{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})++(?!@)",
    ),
    SpanPattern(
        "ip", r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])"
    ),
    SpanPattern("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\.)[0-9]{1,3}){3}(?![0-9])"),
    SpanPattern("card", rf"(?<!\w)\d{{13,19}}{_END_BOUNDARY}"),
    SpanPattern(
        "card",
        r"(?<!\w)\d{4}([ .-])(?:\d{6}\1\d{5}|\d{4}\1\d{4}\1\d{4})" + _END_BOUNDARY,
    ),
    SpanPattern(
        "phone", rf"{_PHONE_PREFIXES}\d{{2,5}}(?:[ .-]\d{{2,5}}){{1,4}}{_END_BOUNDARY}"
    ),
    SpanPattern(
        "phone", rf"{_PHONE_PREFIXES}(?:\d{{3}}[.-])?\d{{3}}[.-]\d{{4}}{_END_BOUNDARY}"
    ),
    SpanPattern("phone", rf"(?<![\w+])\+?\d{{7,12}}{_END_BOUNDARY}"),
)

# Texts that do not match this pattern are filtered out in a single scan.
_PREFILTER_PATTERN = r"[0-9@:]|[\[( ](?i:at[\])]|dot[\]) ])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check that ``value`` has at most 19 digits and ends in a valid Luhn check digit."""
    reversed_digits = reverse(_extract_digits(value))

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(split(reversed_digits, ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return when(F.length(reversed_digits).between(1, 19), total % 10 == 0).otherwise(
        False
    )


def _is_ipv4(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{octet}(?:\[?\.\]?{octet}){{3}}$")


def _passes_base_test(kind: Column, value: Column) -> Column:
    digit_count = F.length(_extract_digits(value))
    return (
        when(kind == "ip", _is_ipv4(value))
        .when(kind == "card", digit_count.between(14, 19) & passes_luhn(value))
        .when(kind == "phone", digit_count.between(10, 15))
        .otherwise(True)
    )


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` to distinguish different texts with the same ``doc_id``."""
    return docs.withColumn("text_hash", xxhash64("text"))


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return every pattern match with its context and distance from the previous match."""
    pattern_index = col("generator")
    match_arrays = [
        regexp_extract_all("text", lit(spec.pattern), 0) for spec in SPAN_PATTERNS
    ]
    gaps = coalesce(
        *(
            when(pattern_index == i, split("text", spec.pattern))
            for i, spec in enumerate(SPAN_PATTERNS)
        )
    )
    matches_by_pattern = (
        texts.filter(col("text").rlike(_PREFILTER_PATTERN))
        .select(
            *TEXT_KEY,
            "text",
            posexplode(array(*match_arrays)).alias("generator", "values"),
        )
        .filter(size("values") > 0)
    )

    def build_match_struct(value: Column, index: Column) -> Column:
        gap = get("gaps", index)
        return struct(
            index.alias("place"),
            value.alias("value"),
            F.length(gap).alias("distance"),
            right(gap, lit(_CONTEXT_CHARS)).alias("before"),
            left(get("gaps", index + 1), lit(_CONTEXT_CHARS)).alias("after"),
        )

    matches = inline(transform("values", build_match_struct))
    return compute_once(matches_by_pattern, {"gaps": gaps}).select(
        *TEXT_KEY, "generator", matches
    )


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return the candidate spans for each distinct ``(doc_id, text_hash, text)``.

    Each has its ``kind``, ``start`` and ``end`` in code points, ``value``, the text ``before`` and
    ``after`` it, and ``is_base``. Base matches that fail validation are dropped.
    """
    pattern_index = col("generator")
    running_window = Window.partitionBy(*TEXT_KEY, pattern_index).orderBy("place")
    length = F.length("value")
    end = F.sum(col("distance") + length).over(running_window).cast("int")
    # Spark does not return match offsets, so compute a running sum of gap and match lengths.
    spans = (
        _extract_matches(texts)
        .distinct()
        .repartition(*TEXT_KEY)
        .select(
            *TEXT_KEY,
            get(lit([spec.kind for spec in SPAN_PATTERNS]), pattern_index).alias(
                "kind"
            ),
            get(lit([spec.is_base for spec in SPAN_PATTERNS]), pattern_index).alias(
                "is_base"
            ),
            (end - length).alias("start"),
            end.alias("end"),
            "value",
            "before",
            "after",
        )
    )
    return spans.filter(~col("is_base") | _passes_base_test(col("kind"), col("value")))


def span_features() -> dict[str, Column]:
    """Return numeric features describing a candidate's format and surrounding context."""
    kind = col("kind")
    value = col("value")
    before = col("before")

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(words: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")

    features = {
        **{f"is_{name}": kind == name for name in KINDS},
        "n_chars": F.length(value),
        "n_digits": count_matches("[0-9]"),
        "n_numbers": count_matches("[0-9]+"),
        "n_spaces": count_matches(" "),
        "n_dashes": count_matches("-"),
        "n_dots": count_matches(r"\."),
        "n_colons": count_matches(":"),
        "n_disguises": count_matches(r"(?i)[\[(](?:at|dot|\.)[\])]| dot "),
        "last_number_digits": F.length(
            regexp_extract(right(value, lit(8)), "[0-9]*$", 0)
        ),
        "has_at_sign": value.contains("@"),
        "has_domain_ending": value.rlike(r"(?i)(?:\.|dot\W{1,2})\p{L}{2,12}$"),
        "has_double_colon": value.contains("::"),
        "has_dialling_prefix": value.rlike(r"^[+(0]"),
        "is_ipv4": _is_ipv4(value),
        "is_date": value.rlike(
            r"^(?:\d\d[.-]\d\d[.-](?:19|20)\d\d|(?:19|20)\d\d[ .-]\d\d)"
        ),
        "passes_luhn": passes_luhn(value),
        "follows_cue": coalesce(
            *(when(kind == name, is_preceded_by(CUES[name])) for name in KINDS)
        ),
        "follows_counter_cue": is_preceded_by(NEGATIVE_CUES),
        "precedes_unit": col("after").rlike(r"^ ?(?:[€£]|(?:EUR|USD|km|kg|bytes)\b)"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}
