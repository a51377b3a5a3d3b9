"""Stream sources and an epoch-idempotent upsert sink for running results.

A running result (a total per customer, a count per day) is a streaming aggregation in
update mode: each micro-batch emits the keys whose value changed. ``write_epoch`` stores
that micro-batch under ``epoch=<id>``, overwriting the folder if the epoch is replayed
after a failure, so a restart never double-counts. ``latest_values`` reads the current
result: per key, the value from the highest epoch (an aggregate, so a hot key costs no
more than any other).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tiffin.sources.tables import SCHEMAS, table_path


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a loyalty table as a stream of its files, in file order, with its declared schema.

    A table stored as one file is addressed by a glob naming exactly that file, since a
    file stream source watches folders and patterns.
    """
    path = table_path(base_dir, name)
    pattern = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def write_epoch(batch: DataFrame, epoch_id: int, sink: str) -> None:
    """Store one micro-batch of changed rows under ``<sink>/epoch=<epoch_id>`` (replay-safe)."""
    batch.write.mode("overwrite").parquet(os.path.join(sink, f"epoch={epoch_id}"))


def run_available(query: StreamingQuery) -> None:
    """Block until a query started with ``availableNow`` has processed everything, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def upsert_stream(
    rows: DataFrame, sink: str, checkpoint: str, output_mode: str = "update"
) -> None:
    """Run a streaming result to completion, storing each micro-batch with ``write_epoch``."""
    query = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch_id: write_epoch(batch, epoch_id, sink))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def latest_values(
    spark: SparkSession, sink: str, schema: T.StructType, keys: list[str]
) -> DataFrame:
    """The current result in an upsert sink: per key, the row of the highest epoch."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    try:
        stored = spark.read.schema(full).parquet(sink)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = stored.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("epoch")).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields]
    )
