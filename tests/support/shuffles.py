"""Read a job's shuffle metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_shuffled_rows[T](
    spark: SparkSession, tmp_dir: Path, job: Callable[[], T]
) -> tuple[T, int]:
    """Run ``job`` and return its result and the total number of shuffle records written."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(dir=tmp_dir))
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        result = job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    metrics = (
        e["Task Metrics"]["Shuffle Write Metrics"]
        for e in events
        if "Task Metrics" in e
    )
    return result, sum(metric["Shuffle Records Written"] for metric in metrics)
