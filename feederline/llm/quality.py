"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good, bad or not at all. No rule is trusted as
such: expectation-maximisation over the counts of vote patterns estimates how often each rule is
right on good texts and on each kind of bad ones, without labels. A document stays when its votes make good more
likely than bad, so one odd property doesn't remove a text that the other rules support.

Properties and votes are built-in SQL functions over one row per document.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederline.llm.secrets import let
from feederline.llm.stored import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: Rule -> (property, bad below, good from, good to, bad above); between good and bad it abstains.
RULES = {
    "length": ("n_words", 10, 40, math.inf, math.inf),
    "symbols": ("n_symbols / n_words", -1, 0, 0.02, 0.1),
    "repeated_lines": ("n_dup_lines / n_lines", -1, 0, 0.05, 0.3),
    "repeated_words": ("n_repeat_words / n_words", -1, 0, 0.05, 0.2),
    "word_length": ("word_chars / n_words", 2.5, 3, 9, 14),
    "variety": ("n_distinct_words / sqrt(n_words)", 1.5, 3, math.inf, math.inf),
    "sentences": ("n_words / n_stops", -1, 2, 60, 200),
}


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the array holds more than once."""

    def covered(hashes: Column) -> Column:
        def marked(order: Column) -> Column:
            places = F.filter(F.transform(order, lambda x, i: F.when(
                F.coalesce(F.get(order, i + 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(order, i - 1)["h"] == x["h"], F.lit(False)), x["i"])), lambda i: i.isNotNull())
            start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
            return F.aggregate(F.array_sort(places), start, lambda s, i: F.struct(
                (i + window).alias("end"), (s["n"] + i + window - F.greatest(i, s["end"])).alias("n")), lambda s: s["n"])

        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(order, marked)).otherwise(0)

    def hashed(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - window),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    return F.when(F.size(words) > window, let(hashed(words), covered)).otherwise(0)


def text_properties(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the measured properties of every text; a null text is empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        F.size(F.array_distinct(words)).alias("n_distinct_words"),
                        repeated_window_words(words).alias("n_repeat_words"))

    measured = docs.select(
        F.col(id_column), let(F.filter(F.split(text, SPACES), lambda w: w != ""), of_words).alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"), F.regexp_count(text, F.lit("[.!?]")).alias("n_stops"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds"))).alias("l"))
    longs = {"n_words": "w.n_words", "word_chars": "w.word_chars", "n_symbols": "n_symbols", "n_lines": "l.n",
             "n_dup_lines": "l.n - l.kinds", "n_repeat_words": "w.n_repeat_words",
             "n_distinct_words": "w.n_distinct_words", "n_stops": "n_stops"}
    return measured.select(id_column, *[F.expr(e).cast("long").alias(name) for name, e in longs.items()])


def votes() -> list[Column]:
    """1 for good, -1 for bad and 0 for none, one column for each rule."""
    out = []
    for name, (measure, bad_below, good_from, good_to, bad_above) in RULES.items():
        numerator, _, divisor = measure.partition(" / ")
        value = F.expr(numerator) / F.greatest(F.expr(divisor or "1"), F.lit(1))
        out.append(F.when((value < bad_below) | (value > bad_above), -1).when(
            value.between(good_from, good_to), 1).otherwise(0).alias(name))
    return out


class Model(NamedTuple):
    """Text classes: the good one first, then a way to be bad for each rule.

    ``chances[k][j]`` is how likely rule j's vote, if it casts one, is good for a text of class k.
    """

    shares: list[float]
    chances: list[list[float]]


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 500) -> Model:
    """Class shares and rule accuracies that make the counted vote patterns most likely.

    Bad texts are bad in different ways: noise has too many symbols but no repeated lines. So each rule
    stands for a class of bad texts, in which it is right at least four times in five, and on good texts
    every rule is wrong at most once in fifty. The rest follows from the counts.
    """
    rules = len(RULES)
    chances = [[0.99] * rules] + [[0.05 if i == j else 0.8 for i in range(rules)] for j in range(rules)]
    model = Model([0.8] + [0.2 / rules] * rules, chances)
    for _ in range(rounds):
        share = [1.0] * (rules + 1)
        # ten made-up votes for each rule and class keep the chances off 0 and 1
        sums = [[[10 * c, 10.0] for c in row] for row in chances]
        for pattern, n in patterns.items():
            logs = [log_likelihood(pattern, model, k) for k in range(rules + 1)]
            scale = [math.exp(x - max(logs)) for x in logs]
            for k, part in enumerate(scale):
                weight = n * part / sum(scale)
                share[k] += weight
                for vote, pair in zip(pattern, sums[k]):
                    pair[0] += weight * (vote > 0)
                    pair[1] += weight * (vote != 0)
        found = [[a / b for a, b in row] for row in sums]
        found[0] = [max(0.98, c) for c in found[0]]
        for j in range(rules):
            found[j + 1][j] = min(0.2, found[j + 1][j])
        after = Model([x / sum(share) for x in share], found)
        change = max(abs(x - y) for x, y in zip(model.shares, after.shares))
        model = after
        if change < 1e-7:
            break
    return model


def log_likelihood(pattern, model: Model, k: int):
    """Log chance of a text of class k with these votes, which may be numbers or columns."""
    total = math.log(model.shares[k])
    for vote, c in zip(pattern, model.chances[k]):
        good, bad = math.log(c), math.log(1 - c)
        # good for a vote of 1, bad for -1, nothing for 0
        total = total + vote * vote * ((good + bad) / 2) + vote * ((good - bad) / 2)
    return total


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: id, measured properties, ``base_failed``, the chance ``p_good`` and ``kept``.

    Texts of fewer than 10 words, or with over 20 % of the words in repeated five-word windows, fail
    outright, null and empty ones among them. Other input columns are not read.
    """
    measured = stored(text_properties(docs, id_column, text_column), "text-properties")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    # at most three votes for each rule: 3 ** 7 patterns
    patterns = {tuple(row)[:-1]: row["count"] for row in measured.groupBy(*votes()).count().collect()}
    model = estimate(patterns)
    good = log_likelihood(votes(), model, 0)
    p_good = 1 / sum((F.exp(F.least(F.lit(700.0), log_likelihood(votes(), model, k) - good))
                      for k in range(1, len(RULES) + 1)), F.lit(1.0))
    return measured.withColumns({"base_failed": failed, "p_good": p_good}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
