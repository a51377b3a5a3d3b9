"""Spark session settings for the analyses, and the shared folder jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from real shuffle
# sizes, splits skewed join partitions and coalesces small ones; UTC keeps dates and
# load timestamps comparable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


MiB = 1 << 20
GiB = 1 << 30

# Spark's default; small inputs never get fewer.
MIN_SHUFFLE_PARTITIONS = 200


def partition_conf(input_bytes: int, bytes_per_partition: int = 512 * MiB) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of Parquet (the purchase log's size).

    * Every shuffle starts with one partition per ``bytes_per_partition`` of input, and at
      least ``MIN_SHUFFLE_PARTITIONS``, so a task's share stays the same however large the
      log grows. Adaptive execution merges the partitions of the small exchanges
      (per-customer totals, dimension sides) up to 256 MiB each.
    * Scans split files into 256 MiB pieces.
    * A join partition over 1 GiB and five times the median is split by the skew handling.
    """
    partitions = max(-(-int(input_bytes) // bytes_per_partition), MIN_SHUFFLE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MiB),
        "spark.sql.files.maxPartitionBytes": str(256 * MiB),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1 * GiB),
    }


def build_session(
    app_name: str = "tiffin",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (``master`` only for local runs).

    On a cluster, pass ``conf=partition_conf(<bytes of the purchase log>)`` so shuffle and
    scan partitions are sized for the data rather than left at Spark's defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` as the session sees it. Jobs never fall back to a
    machine-local temporary folder: a missing setting is an error the caller must fix.
    """
    value = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "tiffin", job, uuid.uuid4().hex)
