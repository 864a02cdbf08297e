"""Helpers for measuring Spark scans and shuffles."""

import io
import json
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def count_scanned_rows(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Count the rows read by an action's file scans, using an event log in a new ``log_dir``."""
    task_metrics = collect_task_metrics(spark, action, log_dir)
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run an action and return its per-task metrics, using an event log in a new ``log_dir``."""
    log_dir.mkdir()
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    lines = (
        line
        for file in log_dir.glob("*/events*")
        for line in file.read_text().splitlines()
    )
    return [
        json.loads(line)["Task Metrics"] for line in lines if '"Task Metrics"' in line
    ]


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in a DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
