"""Checks and summaries of CSV deliveries loaded by header name.

* ``column_mismatches`` - per column, by how many values the loaded rows
  differ from the source's, comparing columns and whole rows as multisets
  (feed rows carry no unique id, and repeated rows are legitimate).
* ``drift_summary`` - for a load of deliveries whose columns changed over
  time, where each column was present and what type it was given.
* ``source_file_summary`` - rows loaded from every delivery file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feederline.sources.storage import materialize, new_run_folder


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every column as text, with empty text counted as NULL."""
    out = []
    for c in columns:
        text = F.col(c).cast("string")
        if isinstance(df.schema[c].dataType, StringType):
            text = F.when(text != "", text)
        out.append(text.alias(c))
    return df.select(*out)


def column_mismatches(source: DataFrame, loaded: DataFrame, columns: list[str]) -> DataFrame:
    """(column, mismatches): how far the loaded rows are from being the source's.

    Whole rows are first counted on both sides by their hash.  Rows that both
    sides have equally often cancel out in every column; in the others,
    values are counted per (column, value), and a column's mismatches are
    the values that either side has more often.  A row that only one side
    has adds one to every column, so swapped values show too.  Zero means
    exactly the source's rows.
    """
    spark = source.sparkSession
    def rows_of(df: DataFrame, side: int) -> DataFrame:
        row = F.xxhash64(*[F.struct(c) for c in columns], *[F.col(c).isNull() for c in columns])
        return _as_text(df, columns).withColumns({"_row": row, "_side": F.lit(side)})

    both = rows_of(source, 1).unionByName(rows_of(loaded, -1))
    path = new_run_folder(spark, "differing-rows")
    materialize(both.groupBy("_row").agg(F.sum("_side").alias("surplus")).filter("surplus <> 0"), path)
    differing = spark.read.schema("_row long, surplus long").parquet(path)
    rows = differing.agg(F.coalesce(F.sum(F.abs("surplus")), F.lit(0))).first()[0]

    values = both.join(differing, "_row", "left_semi").unpivot(["_side"], columns, "column", "value")
    per_value = values.groupBy("column", "value").agg(F.abs(F.sum("_side")).alias("apart"))
    per_column = per_value.groupBy("column").agg(F.sum("apart").alias("mismatches"))
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    return names.join(per_column, "column", "left").select(
        "column", (F.coalesce("mismatches", F.lit(0)) + rows).cast("bigint").alias("mismatches"))


def drift_summary(loaded: DataFrame, date_column: str = "ingestion_date") -> DataFrame:
    """(column, data_type, rows_present, first_seen, last_seen) of an evolving load.

    A column counts as present in a row when it is non-NULL; first and last
    seen are the delivery dates where it was present.
    """
    columns = [c for c in loaded.columns if c != date_column]
    aggs = []
    for c in columns:
        present = F.col(c).isNotNull()
        aggs += [F.count_if(present).alias(f"{c}__n"),
                 F.min(F.when(present, F.col(date_column))).alias(f"{c}__first"),
                 F.max(F.when(present, F.col(date_column))).alias(f"{c}__last")]
    wide = loaded.agg(*aggs)
    parts = ", ".join(f"'{c}', '{loaded.schema[c].dataType.simpleString()}', `{c}__n`, `{c}__first`, `{c}__last`"
                      for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {parts}) AS (column, data_type, rows_present, first_seen, last_seen)")


def source_file_summary(loaded: DataFrame) -> DataFrame:
    """Rows per delivery file, with the delivery's load stamps."""
    return loaded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingestion_timestamp").alias("ingestion_timestamp"),
        F.min("ingestion_date").alias("ingestion_date"))
