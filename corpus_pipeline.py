"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last return the retained documents with their schema unchanged. See each operator's
docstring for how null, empty and duplicate rows are handled. Empty input yields an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from quizmill.llm.corpus import read_corpus
from quizmill.llm.decontamination import drop_contaminated
from quizmill.llm.mixing import cyclic_weights, plan_mix
from quizmill.llm.near_duplicates import drop_near_duplicates
from quizmill.llm.quality import drop_low_quality
from quizmill.llm.token_output import export_tokens
from quizmill.plans.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with an item from ``benchmark``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 1, 2 and 3."""
    return plan_mix(docs, cyclic_weights(docs)).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row as token ids to the shared directory and list the records written."""
    return export_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result before the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
