"""Read corpus tables and filter documents by ID.

==============  =========================================================
``documents``   ``doc_id``, ``text``, ``source`` and any other columns
``labels``      ``doc_id``, ``quality`` and ``toxic``, each 0, 1 or null
``benchmark``   ``item_id``, ``text`` and optionally ``answer``
``embeddings``  ``vec_id`` and the array ``embedding``
==============  =========================================================
"""

from pyspark.sql import DataFrame, SparkSession

from quizmill.llm.side_tables import materialize_side_table

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "6m"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types tasks expect; null text becomes empty.

    Each task holds several off-heap copies of an Arrow batch, which defaults to 64 MB. Unless the
    session already configures a batch size, this sets a smaller one and does not restore it.
    """
    conf = docs_df.sparkSession.conf
    conf.set(_BATCH_SIZE_SETTING, conf.get(_BATCH_SIZE_SETTING, _BATCH_SIZE))
    return docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def _join_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` with null-safe equality.

    The IDs are counted first, and a small set is broadcast to avoid shuffling document text.
    """
    lookup_df = materialize_side_table(ids_df.select("doc_id"))
    return docs_df.join(
        lookup_df, docs_df["doc_id"].eqNullSafe(lookup_df["doc_id"]), how
    )


def semi_join_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``, using null-safe equality."""
    return _join_ids(docs_df, ids_df, "left_semi")


def anti_join_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids_df``, using null-safe equality."""
    return _join_ids(docs_df, ids_df, "left_anti")
