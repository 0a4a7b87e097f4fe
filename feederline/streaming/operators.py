"""General streaming operators: CSV file streams, keyed upserts, stream-static joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feederline.operators.upsert import KeyedSnapshotTable


def stream_csv(spark: SparkSession, folder: str, schema: StructType, with_source_file: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files under ``folder`` as a stream, typed by ``schema``.

    Every file must have a header whose names match ``schema`` in order:
    with ``enforceSchema`` off, Spark checks each file's header and fails
    on a changed or reordered header instead of loading shifted columns.
    Values that do not parse as their type become NULL.
    """
    reader = (spark.readStream.schema(schema).option("header", "true").option("enforceSchema", "false")
              .option("mode", "PERMISSIVE"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(folder)
    return stream.withColumn("source_file", F.col("_metadata.file_path")) if with_source_file else stream


def upsert_stream(stream: DataFrame, table: KeyedSnapshotTable, checkpoint: str, available_now: bool = True):
    """Keep ``table`` current from ``stream``: every micro-batch is merged by key.

    A batch replayed after a failure is merged again, which changes nothing, and
    several streams may feed one table in turn.  Returns the started query.
    """
    writer = (stream.writeStream.foreachBatch(lambda batch, _: table.merge(batch) and None)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def enrich_stream(stream: DataFrame, static: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a stream to a batch table on ``keys`` (stateless, per micro-batch).

    Rows without a match keep NULLs.  ``static`` should hold one row per
    key (pre-aggregate it), so the join never multiplies stream rows.
    """
    return stream.join(static, list(keys), "left")
