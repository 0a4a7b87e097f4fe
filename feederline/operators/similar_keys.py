"""Keys that differ by at most two typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK = "\0"


def comparable_key(key: Column | str) -> Column:
    """A key without spaces and tabs at its ends, in upper case."""
    return F.upper(F.btrim(F.col(key) if isinstance(key, str) else key, F.lit(" \t")))


def _masked(keys: DataFrame, text: str) -> DataFrame:
    """Each row once per choice of up to two positions of its text, with the hash of the text masked there."""
    first, second, whole = F.col("_first"), F.col("_second"), F.col(text)
    masked = F.concat(F.substring(whole, F.lit(1), first - 1), F.when(first > 0, _MASK).otherwise(""),
                      F.substring(whole, first + 1, second - first - 1), F.when(second > 0, _MASK).otherwise(""),
                      F.substring(whole, second + 1, F.length(whole)))
    # Position 0 masks nothing.
    return (keys.withColumn("_second", F.explode(F.sequence(F.lit(0), F.length(whole))))
            .withColumn("_first", F.explode(F.sequence(F.lit(0), F.greatest(second - 1, F.lit(0)))))
            .withColumn("_pattern", F.xxhash64(masked)).drop("_first", "_second", text))


def _edited(keys: DataFrame, text: str) -> DataFrame:
    """Each row once per distinct hash of its text after up to two edits that put masks for unknown characters."""
    at, whole = F.col("_at"), F.col(text)
    before, here, after = (F.substring(whole, F.lit(1), at - 1), F.substring(whole, at, F.length(whole)),
                           F.substring(whole, at + 1, F.length(whole)))
    # Behind the last character, leaving out the next one changes nothing.
    edits = F.array(F.concat(before, after), F.concat(before, F.lit(_MASK), after), F.concat(before, F.lit(_MASK), here))
    for _ in range(2):
        keys = (keys.withColumn("_at", F.explode(F.sequence(F.lit(1), F.length(whole) + 1)))
                .withColumn(text, F.explode(edits)).drop("_at"))
    return keys.withColumn("_pattern", F.xxhash64(text)).drop(text).distinct()


def keys_within_two_edits(left: DataFrame, right: DataFrame, on: str, left_key: str, right_key: str) -> DataFrame:
    """All pairs of keys at most two edits apart, with their number of ``edits``.

    An edit inserts, deletes or replaces one character (a code point); keys are compared by ``comparable_key``.
    ``left`` has the columns ``on`` and ``left_key``, ``right`` has ``on`` and ``right_key``, both without
    repeated rows; only rows equal in ``on`` are compared, and NULL keys match nothing.

    Two edits turn a left text into a right one only if, with masks for the characters they bring in, they turn
    it into the right text masked at the same positions.  An equality join over these patterns finds exactly
    the pairs wanted, so its work grows with their number.  A left key has several hundred patterns and a right
    one fewer, so ``left`` should be the smaller table.
    """
    # The keys alone are small enough for a few tasks, their patterns are not.  Keys that lie by both columns
    # already would not be dealt out again by both.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = (keys.select(on, key, comparable_key(key).alias("_text")).repartition(tasks, key)
            for keys, key in ((left, left_key), (right, right_key)))
    a, b = _edited(a, "_text"), _masked(b, "_text")
    # Spark takes the patterns to be as few as the keys and might broadcast them, hence the hint.
    pairs = a.join(b.hint("merge"), [on, "_pattern"]).select(
        on, left_key, right_key, F.levenshtein(comparable_key(left_key), comparable_key(right_key), 2).alias("edits"))
    return pairs.filter(F.col("edits") >= 0).repartition(on, left_key).distinct()
