"""Mix sources to target weights using built-in Spark SQL functions.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The rest of
its target is a weighted sample without replacement (Efraimidis and Spirakis, IPL 2006): each
document gets an exponential key divided by its quality, and documents are selected in ascending key
order until their word counts cover the remainder. The cumulative sum is first computed over narrow
key bands, so only the documents in one band per source need to be sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quizmill.llm.corpus import read_corpus
from quizmill.plans.joins import lookup_join
from quizmill.plans.ordered import OrderedGroups, Scan, count_before, sum_before
from quizmill.plans.scratch import materialize

MAX_EPOCHS = 3
WEIGHT_CYCLE = (1, 2, 3)

_QUALITY_RANGE = (1e-3, 1e100)
_BANDS_PER_DOUBLING = 16


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("bigint")


def prose_quality(text_col: str = "text") -> Column:
    """Estimate quality for unscored corpora: 1 for prose, decreasing as the symbol ratio rises."""
    num_symbols = regexp_count(text_col, lit(r"[!#$%&*<=>@^_{|}~]"))
    return F.pow(1 - try_divide(num_symbols, octet_length(text_col)), 8)


def _with_cumulative_aggregates(
    sources: DataFrame, order: Sequence[Column | str], **scans: Scan
) -> DataFrame:
    """Add cumulative aggregates over all sources, whose cardinality may be high (one per host)."""
    single_group = sources.withColumn("corpus", lit(0))
    return OrderedGroups(single_group, ["corpus"], order).scan(single_group, **scans)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Return ``(source, weight)``, assigning the weights in ``cycle`` round-robin.

    Sources are sorted in code point order, with null last.
    """
    sources = materialize(docs.select("source").distinct())
    order = [col("source").isNull(), "source"]
    indexed = _with_cumulative_aggregates(sources, order, place=count_before(lit(True)))
    weight = get(lit(list(map(float, cycle))), (col("place") % len(cycle)).cast("int"))
    return indexed.select("source", weight.alias("weight"))


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over capacity by weight too.

    Sources saturate in order of capacity per unit weight. If the first k are saturated, the others
    share the remaining budget. The correct k maximises the remaining budget per unit weight.
    """
    sources = sources.withColumn("capacity", col("source_size") * float(max_epochs))
    weighted = sources.filter("weight > 0")
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    total_capacity = weighted.agg(F.sum("capacity")).first()[0] or 0.0
    suffix_sums = _with_cumulative_aggregates(
        weighted,
        [-col("capacity") / col("weight"), "source"],
        later_capacity=sum_before(col("capacity")),
        later_weight=sum_before(col("weight")),
    )
    shares = suffix_sums.select(
        (budget - total_capacity + col("capacity") + col("later_capacity")).alias(
            "words"
        ),
        (col("weight") + col("later_weight")).alias("weight"),
    )
    words, weight = shares.orderBy(expr("words / weight").desc(), "weight").first() or (
        0.0,
        1.0,
    )
    return sources.withColumn(
        "target", least("capacity", words * col("weight") / weight)
    )


def _sampling_key(quality: Column, seed: int) -> Column:
    """Build the sortable ``(band, key, doc_id)`` sampling key, with ``doc_id`` as tiebreaker."""
    lower, upper = map(lit, _QUALITY_RANGE)
    weight = least(greatest(nanvl(quality.cast("double"), lower), lower), upper)
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52

    def with_band(key: Column) -> Column:
        band = floor(log2(key) * _BANDS_PER_DOUBLING)
        return struct(band.alias("band"), key.alias("key"), "doc_id")

    # The key is referenced twice; bind it to a lambda variable so quality is evaluated only once.
    return transform(array(-log(uniform) / weight), with_band)[0]


def _compute_sampling_cutoffs(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the highest sampling key included in each source's fractional epoch."""
    banded = doc_stats.withColumn("band", col("draw.band"))
    bands = banded.groupBy("source", "band").agg(F.sum("size").alias("words"))
    # The key range bounds the number of bands, regardless of source size.
    running_total = F.sum("words").over(Window.partitionBy("source").orderBy("band"))
    cutoff_bands = materialize(
        lookup_join(
            bands.withColumn("earlier", running_total - col("words")),
            targets,
            ["source"],
            "inner",
        )
        .withColumn("missing", expr("target - epochs * source_size - earlier"))
        .filter("missing > 0 AND missing <= words")
        .select("source", "band", "missing")
    )
    boundary_docs = materialize(
        lookup_join(banded, cutoff_bands, ["source", "band"], "inner")
    )
    ordered_groups = OrderedGroups(boundary_docs, ["source"], ["draw.key", "doc_id"])
    prefix_sums = ordered_groups.scan(boundary_docs, before=sum_before(col("size")))
    band_start = col("draw").withField("key", lit(0.0))
    cutoff = when(expr("before + size / 2 < missing"), col("draw")).otherwise(
        band_start
    )
    return prefix_sums.groupBy("source").agg(F.max(cutoff).alias("last_draw"))


def _copy_count() -> Column:
    is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
    return col("epochs") + is_sampled.cast("bigint")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan defined by one row per source, so applying it does not shuffle any text.

    Attributes:
        draw: Sampling key that orders the documents within a source.
        measured: ``(doc_id, source, size, draw)`` for each document.
        quotas: Each source's ``source_size``, ``target``, number of full ``epochs`` and
            ``last_draw``, the sampling cutoff for the fractional epoch.
    """

    draw: Column
    measured: DataFrame
    quotas: DataFrame

    def report(self) -> DataFrame:
        """Report each document's ``size``, its source's size and target, and words ``taken``."""
        return lookup_join(self.measured, self.quotas, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * _copy_count()).alias("taken"),
            _copy_count().alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each document, preserving all columns."""
        rows = docs.select(struct("*").alias("row"), "source", self.draw.alias("draw"))
        epoch = explode(array_repeat(lit(0), _copy_count().cast("int")))
        return (
            lookup_join(rows, self.quotas, ["source"])
            .select("row", epoch)
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    budget_ratio: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, text, source)`` that meets each target to within half a document.

    A null source is treated as a regular source, and null text has no words. Duplicate rows are
    each counted and are selected or skipped together. The result is deterministic.

    Args:
        docs: The corpus. Other columns are ignored unless ``quality`` references them.
        weights: ``(source, weight)``. Sources without a positive weight are excluded.
        quality: Per-document sampling weight; defaults to :func:`prose_quality`. Null, NaN and
            values near or below zero are clamped to a small positive weight.
        budget_ratio: Word count of the mix as a multiple of the word count of ``docs``.
        max_epochs: Maximum target for a source, as a multiple of its size.
        seed: Random seed for sampling.
    """
    sampling_key = _sampling_key(prose_quality() if quality is None else quality, seed)
    doc_stats = materialize(
        docs.select(
            "doc_id", "source", word_count().alias("size"), sampling_key.alias("draw")
        )
    )

    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(
        lookup_join(sizes, valid_weights, ["source"]).fillna(0, "weight")
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = _with_targets(sources, budget_ratio, max_epochs)
    targets = targets.select("source", "source_size", "target", epochs.alias("epochs"))
    cutoffs = _compute_sampling_cutoffs(doc_stats, targets)
    return MixPlan(
        sampling_key, doc_stats, materialize(lookup_join(targets, cutoffs, ["source"]))
    )


def run_mix_sources(
    spark: SparkSession, data_dir: str, max_epochs: float = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """Plan a mix with round-robin source weights of 1, 2 and 3, and return its report."""
    docs = read_corpus(spark, data_dir)
    return plan_mix(
        docs, cyclic_weights(docs), max_epochs=max_epochs, seed=seed
    ).report()
