"""Synthetic training examples to bootstrap the span model when no annotations exist.

Format templates are filled at random: ``#`` is a digit, ``%`` a hexadecimal digit and ``*`` a
letter. Each value is preceded by a cue for its PII kind, a negative cue, or neither.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quizmill.llm.span_candidates import NEGATIVE_CUES, CUES, KINDS, passes_luhn
from quizmill.plans.projection import compute_once

# Format templates, keyed by labelling rule and then by the PII kind they represent or resemble.
_FORMATS = {
    "always": {
        "email": (
            "*****@*****.com",
            "**ü**.##@****#.******.de",
            "é****@ñ****.es",
            "****@****.**.uk",
            "***** [at] ***** [dot] org",
            "****(at)******.net",
            "***.**** at ***** dot com",
            "*ø@**.no",
            "** at ** dot io",
        ),
        "ip": (
            "2001:db8:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
            "2a0#:%%%%:%%::%%%",
            "fe80::%%%%:%%%%:%%%%",
            "1##[.]##[.]#[.]1##",
            "##.1##.##[.]##",
        ),
        "phone": (
            "+1 (###) ###-####",
            "+## ## #### ####",
            "(###) ###-####",
            "(0##) #### ####",
        ),
    },
    "unless denied": {
        "phone": ("###-###-####", "###.###.####", "0# ## ## ## ##", "0## #### ####"),
    },
    "if announced": {
        "phone": ("##########", "0##########", "###-####", "### ### ###", "#### ####"),
    },
    "if announced or valid": {
        "card": (
            "################",
            "4############",
            "#### #### #### ####",
            "####-####-####-####",
            "####.####.####.####",
            "3### ###### #####",
        ),
    },
    "never": {
        "email": (
            "***** at *******.com",
            "** at ***.org",
            "*****@#.#.#",
            "****@****",
            "******@*********",
            "********@********-**##",
            "##@#.##",
            "**** @ ##.##",
        ),
        "ip": ("1#:##:##", "::", "%%%::%%%", "#:#:#", "9##.3##.#.7##", "##:##:##:##"),
        "phone": (
            "20##-0#-1#",
            "1#.0#.19##",
            "0#-1#-20##",
            "19##-20##",
            "##.##",
            "###.##",
            "## ###",
            "##-##",
            "## ## ##",
            "###-###",
            "##.###.###",
            "##.1##.##.1##",
            "1##.1##.1##.##",
            "20## 20## 20##",
            "#####-####",
            "##.#####",
        ),
    },
}
_FILLERS = (
    "",
    "and then",
    "see",
    "as of now",
    "wie immer",
    "voici",
    "para todos",
    "it is",
)
_ENDINGS = ("", ".", " and so on", ", thanks", " today", "\nNext line", " EUR", " km")
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "*": "abcdefghijklmnopqrstuvwxyz",
}


def _random_choice(options: Column, *salt: Column | str) -> Column:
    row_hash = xxhash64("id", *map(lit, salt))
    return get(options, pmod(row_hash, size(options)).cast("int"))


def _fill_placeholder(symbol: Column, place: Column) -> Column:
    replacements = (
        when(symbol == placeholder, _random_choice(lit(list(alphabet)), place))
        for placeholder, alphabet in _ALPHABETS.items()
    )
    return coalesce(*replacements, symbol)


def generate_synthetic_examples(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate ``count`` synthetic ``(doc_id, text, spans)`` rows with at most one span each."""
    formats = [
        struct(
            lit(rule).alias("rule"),
            lit(kind).alias("kind"),
            lit(template).alias("form"),
        )
        for rule, templates_by_kind in _FORMATS.items()
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]
    samples = spark.range(count).select(
        "id",
        inline(array(_random_choice(array(*formats), "format"))),
        _random_choice(lit(["announced", "denied", "plain", "plain"]), "setting").alias(
            "setting"
        ),
    )
    rule = col("rule")
    kind = col("kind")
    cue_type = col("setting")
    cues = coalesce(*(when(kind == name, lit(list(CUES[name]))) for name in KINDS))
    negative_cues = lit(list(NEGATIVE_CUES))
    cue_options = when(cue_type == "announced", cues).when(
        cue_type == "denied", negative_cues
    )
    cue = concat(
        _random_choice(cue_options, "cue"),
        _random_choice(lit(["", ":", " no.", " is"]), "link"),
    )
    phrases = compute_once(
        samples,
        {
            "lead": concat_ws(
                " ", _random_choice(lit(list(_FILLERS)), "filler"), cue, lit("")
            ),
            "value": array_join(transform(split("form", ""), _fill_placeholder), ""),
        },
    )
    is_pii = (
        (rule == "always")
        | ((rule != "never") & (cue_type == "announced"))
        | ((rule == "unless denied") & (cue_type == "plain"))
        | (
            (rule == "if announced or valid")
            & (cue_type == "plain")
            & passes_luhn(col("value"))
        )
    )
    start = length("lead")
    span = struct(kind, start.alias("start"), (start + length("value")).alias("end"))
    return phrases.select(
        col("id").alias("doc_id"),
        concat("lead", "value", _random_choice(lit(list(_ENDINGS)), "ending")).alias(
            "text"
        ),
        array_compact(array(when(is_pii, span))).alias("spans"),
    )
