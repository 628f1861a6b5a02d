"""Size-bounded sharding using extendible hashing (Fagin et al., TODS 1979).

A bucket holds the documents whose hashes share a prefix. The root bucket is the whole corpus, and
only buckets above the byte limit split on the next bit. As the corpus grows, shards within the
limit therefore keep their documents and names. Only built-in Spark SQL functions are used.

A bucket id is a leading 1 bit followed by the prefix: the root is 1, and ``n`` splits into ``2n``
and ``2n + 1``.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from quizmill.llm.corpus import read_corpus
from quizmill.plans.joins import lookup_join
from quizmill.plans.scratch import materialize, new_scratch_path

MAX_SHARD_BYTES = 64 << 20

_ID_BITS = 40
_TEXT_BITS = 22
HASH_BITS = _ID_BITS + _TEXT_BITS

_MIN_PAGE_BITS = 8
_MAX_PAGE_BITS = 22


def document_hash() -> Column:
    """Return a row's bucket id at the maximum depth.

    The high bits come from ``doc_id`` and the low bits from ``text``, so that rows with the same
    id can still be split.
    """
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - _TEXT_BITS)
    return (1 << HASH_BITS) + shiftleft(id_hash, _TEXT_BITS) + text_hash


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def _with_slot(df: DataFrame, depth: int) -> DataFrame:
    return df.withColumn("slot", shiftright("hash", HASH_BITS - depth))


@dataclass(frozen=True)
class ShardDirectory:
    """A mapping from hash prefixes to shards.

    A flat directory would double in size with every split of its deepest bucket, so this one is
    paged: the first page is indexed by the leading bits, and later pages refine only unresolved
    slots.

    Attributes:
        slots: ``(page_depth, slot, shard_id, depth, shard_bytes)``. A slot is a bucket at the depth
            of its page; ``depth`` is the length in bits of the shard's hash prefix.
        page_depths: The page depths in ascending order.
    """

    slots: DataFrame
    page_depths: tuple[int, ...]

    def shards(self) -> DataFrame:
        """Return ``(shard_id, depth, shard_bytes)`` for each shard."""
        return self.slots.select("shard_id", "depth", "shard_bytes").distinct()

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``shard_id`` to ``docs``, replacing any existing column of that name.

        It is null only for new documents whose hash prefix was not seen during planning.
        """
        df = docs.select(struct("*").alias("row"), document_hash().alias("hash"))
        for depth in self.page_depths:
            page = self.slots.filter(col("page_depth") == depth)
            page = page.select("slot", col("shard_id").alias(f"shard_{depth}"))
            df = lookup_join(_with_slot(df, depth), page, ["slot"])
        shard_id = coalesce(*(f"shard_{depth}" for depth in self.page_depths))
        return df.select(
            col("row").withField("shard_id", shard_id).alias("row")
        ).select("row.*")


def _build_bucket_tree(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return every bucket in the depth range, with ``splits`` and ``is_shard`` flags.

    The input is aggregated only once, because each bucket's totals can be rolled up from its
    descendant slots.
    """
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    hashes = df.withColumns({"lowest": col("hash"), "highest": col("hash")})
    buckets = (
        _with_slot(hashes, max_depth)
        .groupBy("slot")
        .agg(*aggregations)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(
            "depth", expr(f"shiftright(slot, {max_depth} - depth)").alias("bucket")
        )
        .agg(*aggregations)
    )
    needs_split = (col("bytes") > max_bytes) & (col("lowest") < col("highest"))
    sibling_window = Window.partitionBy(shiftright("bucket", 1))
    parent_needs_split = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window)
    )
    is_shard = ~needs_split & (parent_needs_split | (col("depth") == 0))
    return buckets.withColumns({"splits": needs_split, "is_shard": is_shard})


def _build_directory_page(tree: DataFrame, page_depth: int) -> DataFrame:
    suffix_bits = f"{page_depth} - depth"
    return tree.filter("is_shard").selectExpr(
        f"{page_depth} AS page_depth",
        f"explode(sequence(shiftleft(bucket, {suffix_bits}), ~shiftleft(~bucket, {suffix_bits}))) AS slot",
        "bucket AS shard_id",
        "depth",
        "bytes AS shard_bytes",
    )


def plan_shards(
    docs: DataFrame, max_shard_bytes: int = MAX_SHARD_BYTES
) -> ShardDirectory:
    """Split ``(doc_id, text)`` rows into shards of at most ``max_shard_bytes`` of UTF-8 text.

    Only rows that cannot be split by hash (a single document or duplicates of one row) may exceed
    the limit, and they get a dedicated shard. Null texts count as zero bytes, null ids are hashed
    like any other value, and empty input produces no shards.
    """
    if max_shard_bytes < 1:
        raise ValueError("max_shard_bytes must be positive")
    df = materialize(
        docs.select(document_hash().alias("hash"), _text_bytes().alias("bytes"))
    )
    largest_bucket_bytes = df.agg(F.sum("bytes")).first()[0] or 1
    pages: dict[int, DataFrame] = {}
    while largest_bucket_bytes:
        min_depth = max(pages, default=0)
        estimated_bits = (
            math.ceil(math.log2(largest_bucket_bytes / max_shard_bytes)) + 1
        )
        max_depth = min(
            min_depth + min(max(estimated_bits, _MIN_PAGE_BITS), _MAX_PAGE_BITS),
            HASH_BITS,
        )
        tree = materialize(
            _build_bucket_tree(df, min_depth, max_depth, max_shard_bytes)
        )
        pages[max_depth] = _build_directory_page(tree, max_depth)

        unresolved_buckets = tree.filter(col("splits") & (col("depth") == max_depth))
        largest_bucket_bytes = unresolved_buckets.agg(F.max("bytes")).first()[0]
        unresolved_slots = unresolved_buckets.select(col("bucket").alias("slot"))
        df = lookup_join(
            _with_slot(df, max_depth), unresolved_slots, ["slot"], "left_semi"
        )
    return ShardDirectory(
        materialize(reduce(DataFrame.union, pages.values())), tuple(pages)
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write ``shards/shard_id=<id>`` and their ``directory`` as Parquet into a new folder.

    Returns ``(doc_id, n_bytes, shard_id, depth, shard_bytes, oversized)`` for each row in the
    written shards. See :func:`plan_shards` for edge cases.
    """
    directory = plan_shards(docs, max_shard_bytes)
    assigned = directory.assign(docs)
    assigned.repartition("shard_id").write.parquet(
        f"{output_dir}/shards", partitionBy="shard_id"
    )
    directory.slots.write.parquet(f"{output_dir}/directory")

    written_docs = docs.sparkSession.read.schema(assigned.schema).parquet(
        f"{output_dir}/shards"
    )
    sizes = written_docs.select("doc_id", _text_bytes().alias("n_bytes"), "shard_id")
    report = lookup_join(sizes, directory.shards(), ["shard_id"])
    return report.withColumn("oversized", col("shard_bytes") > max_shard_bytes)


def run_shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return their shard assignments."""
    docs = read_corpus(spark, data_dir)
    return write_shards(docs, output_dir or new_scratch_path(spark), max_shard_bytes)
