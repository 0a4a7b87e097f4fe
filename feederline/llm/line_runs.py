"""Repeated runs of lines, found with a suffix array over line ids.

Prefix doubling: suffixes are ranked by their first line, then by 2, 4, 8, ... lines, each time from
the ranks of two halves. Only suffixes whose first lines occur elsewhere go on, so the work follows
the repeated part of the corpus.

A run matters from some number of words. From each line on, and up to each line, the shortest window
with that many words has a length that depends on its lines only; suffixes whose windows have equal
length and equal ranks form an interval of the suffix array with that common prefix. All but the
first window of an interval are later copies. Together they cover the maximal repeated runs, whose
lines are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederline.llm.stored import stored


def _ranked(pairs: DataFrame) -> DataFrame:
    """``(doc, line, rank)`` of the suffixes whose (left, right) pair occurs more than once, in pair order."""
    kinds = pairs.groupBy("left", "right").agg(F.count("*").alias("n")).where("n > 1")
    ranks = stored(kinds.orderBy("left", "right").select("left", "right", F.monotonically_increasing_id().alias("rank")), "ranks")
    return stored(pairs.join(ranks, ["left", "right"]).select("doc", "line", "rank"), "suffixes")


def suffix_ranks(lines: DataFrame, longest: int) -> list[DataFrame]:
    """Ranks of the suffixes of ``lines(doc, line, id)`` by their first 1, 2, 4, ... up to ``longest`` lines.

    A level only has the suffixes whose prefix of that length occurs more than once.
    """
    levels = []
    level = _ranked(lines.select("doc", "line", F.col("id").alias("left"), F.lit(0).cast("long").alias("right")))
    while not level.isEmpty():
        levels.append(level)
        step = 1 << (len(levels) - 1)
        if 2 * step > longest:
            break
        right = level.select("doc", (F.col("line") - step).alias("line"), F.col("rank").alias("right"))
        level = _ranked(level.withColumnRenamed("rank", "left").join(right, ["doc", "line"]))
    return levels


def windows(lines: DataFrame, min_words: int) -> DataFrame:
    """``(doc, line, length)``: the shortest windows with ``min_words`` words from and up to every line."""
    in_order = Window.partitionBy("doc").orderBy("line")
    placed = lines.select("doc", "line", F.sum("words").over(in_order).alias("end"), "words",
                          F.sum("words").over(Window.partitionBy("doc")).alias("all_words"))
    placed = placed.withColumn("start", F.col("end") - F.col("words"))
    onward = F.count("*").over(Window.partitionBy("doc").orderBy("start").rangeBetween(0, min_words - 1))
    back = F.count("*").over(Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_words, 0))
    placed = placed.withColumns({"onward": onward.cast("int"), "back": back.cast("int")})
    from_here = placed.where(F.col("all_words") - F.col("start") >= min_words).select("doc", "line", F.col("onward").alias("length"))
    up_to_here = placed.where(F.col("end") >= min_words).select(
        "doc", (F.col("line") - F.col("back") + 1).alias("line"), F.col("back").alias("length"))
    return from_here.unionByName(up_to_here).distinct()


def later_copies(levels: list[DataFrame], found: DataFrame) -> DataFrame:
    """``(doc, line, length)`` of the windows that have an equal one at an earlier place."""
    found = stored(found.join(levels[0].select("doc", "line"), ["doc", "line"]), "windows")
    keyed = None
    for k, level in enumerate(levels):
        step = 1 << k
        right = level.select("doc", F.col("line").alias("last"), F.col("rank").alias("right"))
        mine = found.where((F.col("length") >= step) & (F.col("length") < 2 * step)).withColumn(
            "last", F.col("line") + F.col("length") - step)
        mine = mine.join(level.withColumnRenamed("rank", "left"), ["doc", "line"]).join(right, ["doc", "last"]).select(
            "doc", "line", "length", "left", "right")
        keyed = mine if keyed is None else keyed.unionByName(mine)
    keyed = stored(keyed, "intervals")
    interval = ["length", "left", "right"]
    first = keyed.groupBy(*interval).agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(first, interval).where(F.struct("doc", "line") > F.col("first")).select("doc", "line", "length")


def remove_repeated_lines(docs: DataFrame, min_words: int = 20, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Per row: the id, the text without later copies of line runs, and ``removed_lines``.

    A run counts from ``min_words`` words, in one line or many; the copy with the smallest id, and the
    first one in a document, stays. Lines compare exactly and blank ones are ignored. A null text stays
    null, a row without id stays as it is, and rows that repeat an id are told apart by their texts; of
    equal rows all are treated alike. Other input columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn(
        "doc", F.struct("id", F.xxhash64("text").alias("mark")))
    split = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("number"), F.when(line.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(line)).alias("id"),
        F.size(F.split(F.trim(line), r"[\x20\x09-\x0D]+")).alias("words"))), lambda x: x["id"].isNotNull())
    lines = stored(texts.where("id is not null").select("doc", F.posexplode(split).alias("line", "x")).select(
        "doc", "line", "x.id", "x.number", "x.words").distinct(), "lines")
    levels = suffix_ranks(lines, min_words)
    if not levels:
        return texts.select(F.col("id").alias(id_column), F.col("text").alias(text_column), F.lit(0).alias("removed_lines"))
    copies = later_copies(levels, windows(lines, min_words)).groupBy("doc", "line").agg(F.max("length").alias("length"))
    covered = F.max(F.col("line") + F.col("length")).over(Window.partitionBy("doc").orderBy("line")) > F.col("line")
    marked = lines.join(copies.select("doc").distinct(), "doc", "left_semi").join(copies, ["doc", "line"], "left")
    removed = marked.withColumn("gone", covered).where("gone").groupBy("doc").agg(F.collect_set("number").alias("numbers"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("numbers", i))
    return texts.join(removed, "doc", "left").select(
        F.col("id").alias(id_column), F.when(F.col("numbers").isNull(), F.col("text")).otherwise(
            F.array_join(kept, "\n")).alias(text_column), F.coalesce(F.size("numbers"), F.lit(0)).alias("removed_lines"))
