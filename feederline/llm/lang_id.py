"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of character n-grams. Texts are compared by their
cross-entropy per character; the lowest wins. A text is rejected when even the best models of its parts
find it more surprising than almost any text of its language, so other languages and noise go.

A model needs only so much text: it is fitted on a bounded number of documents per language. The
n-grams of all languages lie in one sorted array of hashes with a row of log-probabilities each, so
a text is scored for all languages with one lookup per character and order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederline.llm.words import mix

ORDER = 4
UNKNOWN = "und"
_SLICE_CHARS = 1 << 18
_BEGINNINGS = (8, 32, 128)
_PART = 64
_GAP = np.uint32(32)
_POWERS = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in range(16)]


def characters(texts: list[str | None]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Lower-case letters of whole texts, with one space for anything between them.

    Yields slices of the list with the code points of its texts and where each text ends. A text starts
    and ends with a space; one without a letter is a space only.
    """
    at = 0
    while at < len(texts):
        parts, size, to = [], 0, at
        while to < len(texts) and (size < _SLICE_CHARS or to == at):
            parts.append(" " + (texts[to] or "").lower() + " ")
            size += len(parts[-1])
            to += 1
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(p) for p in parts])
        letters = (codes >= 97) & (codes <= 122)
        high = np.flatnonzero(codes >= 128)
        if len(high):
            kinds, place = np.unique(codes[high], return_inverse=True)
            letters[high] = np.array([chr(c).isalpha() for c in kinds.tolist()])[place]
        codes = np.where(letters, codes, _GAP)
        first = np.zeros(len(codes), bool)
        first[0] = True
        first[ends[:-1]] = True
        keep = letters | first
        keep[1:] |= letters[:-1]
        yield slice(at, to), codes[keep], np.cumsum(keep)[ends - 1]
        at = to


def grams(codes: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the n-grams that end at each character; before a text's start there are zeros."""
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0))
    out = codes.astype(np.uint64) + np.uint64(1)
    for back in range(1, order):
        before = np.zeros(len(codes), np.uint64)
        before[back:] = codes[:-back].astype(np.uint64) + np.uint64(1) if back < len(codes) else 0
        before[place < back] = 0
        out = out + before * _POWERS[back]
    return mix(out + np.uint64(order))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.concatenate([[0], ends[:-1]]), axis=0, dtype=np.float64)


class CharModels(NamedTuple):
    """Per order, from 1: sorted n-gram hashes and one row of natural log-probabilities for each.

    ``missing[n]`` has the log weights of the shorter n-gram where an n-gram's context is known.
    ``limits`` has a row for each language; see ``_limits``.
    """

    languages: list[str]
    hashes: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    floor: float
    limits: np.ndarray

    def costs(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Negative log-probability of each character (rows) in each language."""
        order = len(self.hashes)
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        left = np.arange(len(codes))
        for n in range(order, 0, -1):
            here = grams(codes, ends, n)[left]
            at = np.minimum(np.searchsorted(self.hashes[n - 1], here), len(self.hashes[n - 1]) - 1)
            hit = self.hashes[n - 1][at] == here
            out[left[hit]] += self.logs[n - 1][at[hit]]
            left = left[~hit]
            if not len(left):
                break
            if n == 1:
                out[left] += self.floor
                break
            context = np.zeros(len(codes), np.uint64)
            context[1:] = grams(codes, ends, n - 1)[:-1]
            context[np.concatenate([[0], ends[:-1]])] = 0
            here = context[left]
            at = np.minimum(np.searchsorted(self.contexts[n - 1], here), len(self.contexts[n - 1]) - 1)
            hit = self.contexts[n - 1][at] == here
            out[left[hit]] += self.weights[n - 1][at[hit]]
        return -out

    def entropies(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mean cost per character of each text (rows) in each language."""
        return _sums(self.costs(codes, ends), ends) / np.diff(ends, prepend=0)[:, None]


def _count_table(texts: list[str], order: int):
    """Distinct n-grams with their counts, context and shorter n-gram (the one without the first character)."""
    found = []
    for _, codes, ends in characters(texts):
        whole, tail, context = grams(codes, ends, order), None, np.zeros(len(codes), np.uint64)
        if order > 1:
            tail = grams(codes, ends, order - 1)
            context[1:] = tail[:-1]
            context[np.concatenate([[0], ends[:-1]])] = 0
        found.append((whole, context, tail if order > 1 else np.zeros(len(codes), np.uint64)))
    whole, context, tail = (np.concatenate(x) for x in zip(*found))
    whole, first, counts = np.unique(whole, return_index=True, return_counts=True)
    return whole, context[first], tail[first], counts


def _kneser_ney(texts: list[str], order: int) -> tuple[list[dict], list[dict], float]:
    """Per order, probabilities of the seen n-grams and weights of the shorter one per context."""
    tables = [_count_table(texts, n) for n in range(1, order + 1)]
    probabilities, weights = [], []
    size = len(tables[0][0]) + 1
    for n in range(1, order + 1):
        whole, context, tail, counts = tables[n - 1]
        if n < order:  # below the highest order, an n-gram counts once for each different character before it
            longer = np.sort(tables[n][2])
            counts = np.maximum(1, np.searchsorted(longer, whole, "right") - np.searchsorted(longer, whole, "left"))
        ones, twos = (counts == 1).sum(), (counts == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        kinds, place = np.unique(context, return_inverse=True)
        total = np.bincount(place, counts)
        spare = discount * np.bincount(place) / total
        lower = 1 / size if n == 1 else np.array([probabilities[-1][t] for t in tail.tolist()])
        p = (counts - discount) / total[place] + spare[place] * lower
        probabilities.append(dict(zip(whole.tolist(), p.tolist())))
        weights.append(dict(zip(kinds.tolist(), spare.tolist())))
    return probabilities, weights, weights[0][0] / size


def _limits(models: CharModels, language: int, texts: list[str], margin: float) -> tuple[float, float]:
    """Highest accepted cross-entropy of a long text, and what a text of one character may have on top.

    The allowance falls with the root of the length, and is measured on the beginnings of the texts.
    Quantiles, not extremes, so that a few texts with a wrong label don't let their language in.
    """
    found, sizes = [], []
    for _, codes, ends in characters([t[:n] for n in (None, *_BEGINNINGS) for t in texts]):
        found.append(models.entropies(codes, ends)[:, language])
        sizes.append(np.diff(ends, prepend=0))
    found, sizes = np.concatenate(found), np.concatenate(sizes)
    whole = np.arange(len(found)) < len(texts)
    longer = whole & (sizes >= np.median(sizes[whole]))
    excess = (found - np.median(found[longer])) * np.sqrt(sizes)
    low, middle, high = np.quantile(excess[sizes > 1] if (sizes > 1).any() else excess, (0.25, 0.5, 0.75))
    # the fewer texts, the less they show how texts differ
    return np.quantile(found[longer], 0.95) + margin * (1 + 1 / np.sqrt(longer.sum())), max(0.0, middle + 3 * (high - low))


def fit(samples: dict[str, list[str]], order: int = ORDER, margin: float = 0.3) -> CharModels:
    """Models of the languages from sample texts; a fifth of them is held out and calibrates the rejection.

    A text is rejected when its cross-entropy is more than ``margin`` over a high quantile of that of the
    held-out texts; short texts, whose mean varies more, may have more. A language of less than five
    texts holds out a fifth of their words instead.
    """
    held_out, learned = {}, {}
    for name, texts in samples.items():
        if len(texts) < 5:
            found = " ".join(texts).split()
            size = -(-len(found) // 5)
            texts = [" ".join(found[i : i + size]) for i in range(0, len(found), size)]
        held_out[name], learned[name] = texts[: max(1, len(texts) // 5)], texts[len(texts) // 5 :]
    languages = sorted(samples)
    parts = {name: _kneser_ney(texts, order) for name, texts in learned.items()}
    hashes, logs, contexts, weights = [], [], [], []
    floor = min(p[2] for p in parts.values())
    for n in range(order):
        seen = np.array(sorted(set().union(*(parts[x][0][n] for x in languages))), np.uint64)
        known = np.array(sorted(set().union(*(parts[x][1][n] for x in languages))), np.uint64)
        hashes.append(seen)
        contexts.append(known)
        # a language that hasn't seen an n-gram takes it for as likely as an unknown character
        logs.append(np.log(np.stack([np.array([parts[x][0][n].get(h, floor) for h in seen.tolist()])
                                     for x in languages], axis=1)).astype(np.float32))
        weights.append(np.log(np.stack([np.array([max(1e-6, parts[x][1][n].get(h, 1.0)) for h in known.tolist()])
                                        for x in languages], axis=1)).astype(np.float32))
    models = CharModels(languages, hashes, logs, contexts, weights, float(np.log(floor)), np.zeros((len(languages), 2)))
    for k, name in enumerate(languages):
        models.limits[k] = _limits(models, k, held_out[name], margin)
    return models


def _judge(models: CharModels, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, cross-entropy and acceptance of every text."""
    names, found = [], [(np.zeros(0), np.zeros(0), np.zeros(0, bool))]
    for _, codes, ends in characters(texts):
        sizes = np.diff(ends, prepend=0)
        single = models.costs(codes, ends)
        costs = _sums(single, ends) / sizes[:, None]
        best = costs.argmin(axis=1)
        lowest = costs[np.arange(len(best)), best]
        # characters depend on each other: a text says as much as a tenth of its length
        share = np.exp(-(costs - lowest[:, None]) * np.maximum(1, sizes / 10)[:, None])
        # a text in several of the languages is no stranger: each part counts in the language that suits it best
        parts = -(-sizes // _PART)
        last = np.cumsum(parts)
        number = np.arange(last[-1]) - np.repeat(last - parts, parts)
        cuts = np.minimum(np.repeat(ends - sizes, parts) + (number + 1) * _PART, np.repeat(ends, parts))
        mixed = _sums(_sums(single, cuts).min(axis=1), last) / sizes
        limit = models.limits[best, 0] + models.limits[best, 1] / np.sqrt(sizes)
        none = sizes <= 1
        names += [UNKNOWN if n else models.languages[b] for n, b in zip(none, best)]
        found.append((np.where(none, 0.0, 1 / share.sum(axis=1)), np.where(none, 0.0, lowest), ~none & (mixed <= limit)))
    return names, *(np.concatenate(x) for x in zip(*found))


def _predict(models):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, *rest = _judge(models.value, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), *map(pa.array, rest)],
                                             [batch.schema.names[0], "lang_pred", "score", "entropy", "accepted"])

    return predict


def sample_texts(docs: DataFrame, learn_from: Column, per_language: int, id_column: str, text_column: str,
                 lang_column: str) -> dict[str, list[str]]:
    """Up to ``per_language`` documents of each language, the first ones by a hash of the id."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "id"))
    usable = learn_from & F.col(lang_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")
    ids = (docs.where(usable).select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"),
                                     F.xxhash64(id_column).alias("order"))
           .withColumn("rank", rank).where(F.col("rank") <= per_language).select("id", "lang"))
    texts = docs.where(usable).select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"),
                                      F.col(text_column).alias("text"))
    # per_language ids for each language at most
    rows = texts.join(F.broadcast(ids), ["id", "lang"]).orderBy("lang", F.xxhash64("id"), "text").toLocalIterator()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


def identify(docs: DataFrame, learn_from: Column, per_language: int = 500, id_column: str = "doc_id",
             text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Per row: the id, ``lang_pred``, ``score`` (chance of the prediction), ``entropy`` and ``accepted``.

    ``learn_from`` selects the rows whose labels may be used; of these, at most ``per_language`` documents
    per language are. A null text or one without a letter gives ``und`` and isn't accepted, as does every
    text when there is nothing to learn from. Other input columns are not read.
    """
    samples = sample_texts(docs, learn_from, per_language, id_column, text_column, lang_column)
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    if not samples:
        return rows.select(id_column, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("entropy"), F.lit(False).alias("accepted"))
    models = docs.sparkSession.sparkContext.broadcast(fit(samples))
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(_predict(models), f"`{id_column}` {kind}, lang_pred string, score double, "
                                             "entropy double, accepted boolean")


def keep_identified(docs: DataFrame, per_language: int = 500, id_column: str = "doc_id", text_column: str = "text",
                    lang_column: str = "lang") -> DataFrame:
    """``docs`` without the rows that ``identify`` rejects, learning from all labelled rows.

    With nothing to learn from, no row is rejected.
    """
    samples = sample_texts(docs, F.lit(True), per_language, id_column, text_column, lang_column)
    if not samples:
        return docs
    models = docs.sparkSession.sparkContext.broadcast(fit(samples))
    place = docs.columns.index(text_column)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_judge(models.value, batch.column(place).to_pylist())[-1]))

    return docs.mapInArrow(keep, docs.schema)
