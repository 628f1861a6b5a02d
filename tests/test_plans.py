import random
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    md5,
    sort_array,
    spark_partition_id,
)

from quizmill.plans.components import connected_components
from quizmill.plans.concurrent import run_concurrently
from quizmill.plans.joins import lookup_join
from quizmill.plans.numbering import explode_range, number_rows
from quizmill.plans.ordered import (
    OrderedGroups,
    count_before,
    following,
    last_non_null,
    previous,
)
from quizmill.plans.projection import compute_once
from quizmill.plans.scratch import materialize, ensure_checkpoint_dir
from quizmill.session import scoped_settings
from tests.support.tables import get_final_plan, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of keys are 'hot', a sixth are null; ``rare`` is mostly null."""
    return spark.range(0, 12_000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 500) END AS key",
        "nullif(pmod(hash(id), 7), 0) AS step",
        "IF(id % 1999 = 0, id, NULL) AS rare",
    )


def test_sliced_scans_match_window_functions(skewed, as_if_large):
    scanned = OrderedGroups(skewed, ["key"], ["step", "id"]).scan(
        skewed,
        before=previous(col("step")),
        after=following(col("id")),
        known=last_non_null(col("rare")),
        counted=count_before(col("step") > 3),
    )
    window = Window.partitionBy("key").orderBy("step", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "id",
        lag("step").over(window),
        lead("id").over(window),
        last("rare", ignorenulls=True).over(preceding_window),
        count_if(col("step") > 3).over(preceding_window),
    )
    actual = rows(scanned, "id", "before", "after", "known", "counted")
    assert sorted(actual) == sorted(rows(expected))


def test_slice_summaries_are_broadcast_only_below_threshold(spark, skewed, as_if_large):
    def get_scan_plan(length):
        text_df = skewed.withColumn("text", expr(f"randstr({length}, 1)"))
        groups = OrderedGroups(skewed, ["key"], ["id"])
        return get_final_plan(
            groups.scan(text_df, before=previous(col("text"))).select(F.hash("before"))
        )

    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert "BroadcastHashJoin" in get_scan_plan(1)
        assert "BroadcastHashJoin" not in get_scan_plan(4000)


def test_single_group_scan_is_distributed_across_partitions(spark, as_if_large):
    single_group = spark.range(12_000).withColumn("key", expr("id DIV 100000"))
    with scoped_settings(spark, NO_COALESCE_CONF):
        scanned = OrderedGroups(single_group, ["key"], ["id"]).scan(
            single_group, position=count_before(lit(True))
        )
        partition_counts = scanned.groupBy(spark_partition_id()).agg(
            expr("count_if(position = id)")
        )
        sizes = [size for _, size in rows(partition_counts)]
    assert sum(sizes) == 12_000
    assert max(sizes) < 4_000


def test_scan_handles_thousands_of_slices(spark, as_if_large):
    single_group = spark.range(100_000).withColumn("key", expr("id DIV 100000"))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2500"}):
        groups = OrderedGroups(single_group, ["key"], ["id"])
    scanned = groups.scan(single_group, position=count_before(lit(True)))
    assert scanned.filter("position = id").count() == 100_000


def test_lookup_join_on_aggregate_uses_skew_join(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with scoped_settings(spark, skew_join_conf):
        first_ids = skewed.groupBy("key").agg(F.min("id").alias("first_id"))
        result = (
            lookup_join(skewed, first_ids, ["key"])
            .groupBy("key")
            .agg(expr("sum(id - first_id)"))
        )
        assert "skew=true" in get_final_plan(result)


def test_rows_are_numbered_in_order_across_partitions(spark, skewed):
    with scoped_settings(spark, NO_COALESCE_CONF):
        numbered = number_rows(skewed, [-col("id")], "number", start=2**40)
    assert numbered.rdd.getNumPartitions() == 8
    assert rows(numbered, "id", "number") == [
        (11_999 - n, 2**40 + n) for n in range(12_000)
    ]


def test_ranges_are_exploded_across_block_boundaries(spark):
    ranges = spark.createDataFrame(
        [(5, 5), (1, 10_000), (3, 25_001)], "low long, high long"
    )
    exploded = explode_range(ranges, col("low"), col("high"), "n")
    assert sorted(rows(exploded, "low", "n")) == sorted(
        (low, n) for low, high in rows(ranges) for n in range(low, high + 1)
    )


def test_compute_once_prevents_inlining_into_filter(spark):
    digests = compute_once(spark.range(3), {"digest": md5(col("id").cast("string"))})
    assert (
        get_final_plan(digests.filter("digest > 'a' OR digest < '1'")).count("md5") == 1
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(201, 260)),
        (301, 300),
    ]
    components = connected_components(spark.createDataFrame(edges, "a long, b long"))
    groups = components.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(nodes for (nodes,) in rows(groups, "nodes")) == [
        list(range(150)),
        list(range(200, 260)),
        [300, 301],
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = ensure_checkpoint_dir(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)


def test_concurrent_actions_return_in_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
