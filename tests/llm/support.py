"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quizmill.plans.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Names that can collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "score",
    "label",
    "kept",
    "component_id",
    "fingerprint",
    "size",
    "draw",
    "copies",
    "weight",
    "target",
    "hash",
    "slot",
    "spans",
    "text_hash",
    "item_id",
    "start",
    "node",
    "a.b",
    "_lookup_source",
    "_lookup_doc_id",
)

_COMMON_WORDS = ("the", "of", "and", "to", "a", "in", "is", "it")
_VOCABULARY_RNG = random.Random(0)
VOCABULARY = [
    "".join(
        _VOCABULARY_RNG.choices(
            string.ascii_lowercase, k=_VOCABULARY_RNG.randint(4, 11)
        )
    )
    for _ in range(5000)
]


def words(rng: random.Random, num_words: int) -> list[str]:
    """Sample random words, about a third of which are stop words."""
    pools = rng.choices([_COMMON_WORDS, VOCABULARY], [1, 2], k=num_words)
    return [rng.choice(pool) for pool in pools]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words grouped into sentences."""
    tokens = words(rng, num_words)
    return " ".join(
        f"{' '.join(tokens[i : i + 9]).capitalize()}." for i in range(0, num_words, 9)
    )


def table(spark: SparkSession, schema_ddl: str, records: list[tuple]) -> DataFrame:
    """Materialize ``records`` as a two-file table, padding short tuples with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return materialize(spark.createDataFrame(arrow_table).repartition(2))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names that operators must ignore and pass through."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Build a corpus from ``(doc_id, text, source)`` tuples and add ``CLASHING_COLUMNS``."""
    return with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, records))
