"""A word bigram model over the whole corpus, for log-probabilities and perplexity of texts.

Interpolated modified Kneser-Ney smoothing over all word pairs of the corpus, those seen once included.

Counting: tasks count the word pairs of their texts and send them, packed, to shards. A shard is a
range of second words within one of eight classes of first words, so the pairs of a frequent word
spread over several shards. Every shard writes its pairs as sorted hash arrays into the shared
folder, and a second, smaller exchange does the same for words.

Scoring: workers map those files into memory and look pairs up by binary search. Pages in use are
shared by the workers of a machine and are read on demand, so the model may exceed their memory. The
shared folder must therefore be mounted as a path on every machine.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederline.llm.stored import stored
from feederline.llm.words import mix, words
from feederline.sources.storage import new_run_folder

END = np.uint64(0x5DEECE66D5DEECE6)
CLASSES = 8
SHARD_BYTES = 24 << 20
FLUSH_TOKENS = 6_000_000
PAIR = np.dtype([("key", "<u8"), ("count", "<u4")])
WORD = np.dtype([("key", "<u8"), ("count", "<u8"), ("before", "<u4"), ("ones", "<u4"), ("twos", "<u4"), ("more", "<u4")])


def tokens(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Word hashes of whole texts, each text followed by one end token, and where the texts end."""
    for part in words(column):
        ends = part.first[1:]
        yield part.rows, np.insert(part.hashes, ends, END), ends + np.arange(1, len(ends) + 1)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first) * np.uint64(3) + second


def _before(found: np.ndarray) -> np.ndarray:
    """The token before each one; a text starts after an end token."""
    return np.concatenate([[END], found[:-1]])


def _shard(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    part = (second >> np.uint64(32)) * np.uint64(shards // CLASSES) >> np.uint64(32)
    return ((first >> np.uint64(61)) * np.uint64(shards // CLASSES) + part).astype(np.int64)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[at], *(np.add.reduceat(v[order], at) for v in values)


def _count_pairs(shards: int):
    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        second = np.concatenate(found)
        first = _before(second)
        _, at, counts = np.unique(_pair_keys(first, second), return_index=True, return_counts=True)
        first, second = first[at], second[at]
        order = np.argsort((first & np.uint64(7 << 61)) | (second >> np.uint64(3)))
        first, second, counts = first[order], second[order], counts[order].astype(np.uint32)
        cuts = np.searchsorted(_shard(first, second, shards), np.arange(shards + 1))
        rows = []
        for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                new = np.flatnonzero(np.concatenate([[True], second[a + 1 : b] != second[a : b - 1]]))
                runs = np.diff(new, append=b - a).astype(np.uint32)
                rows.append((shard, second[a:b][new].tobytes(), runs.tobytes(), first[a:b].tobytes(), counts[a:b].tobytes()))
        columns = list(zip(*rows)) or [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                          ["shard", "second", "runs", "first", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, hashes, _ in tokens(batch.column(0)):
                found.append(hashes)
                size += len(hashes)
                if size >= FLUSH_TOKENS:
                    yield packed(found)
                    found, size = [], 0
        if found:
            yield packed(found)

    return count


def _write(folder: str, name: str, records: np.ndarray) -> str:
    """Write an array under a new name, so that a task that runs again disturbs nobody."""
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    records.tofile(path)
    return path


def _unpack(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in column])


def _write_pairs(folder: str, parts: int):
    """Merge and write a shard's pairs, and hand on what words need to know."""

    def merge(table: pa.Table) -> pa.Table:
        second = np.repeat(_unpack(table["second"], np.uint64), _unpack(table["runs"], np.uint32))
        first, counts = _unpack(table["first"], np.uint64), _unpack(table["counts"], np.uint32).astype(np.uint64)
        keys = _pair_keys(first, second)
        order = np.argsort(keys)
        keys, first, second, counts = keys[order], first[order], second[order], counts[order]
        at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, first, second, counts = keys[at], first[at], second[at], np.add.reduceat(counts, at)
        pairs = np.empty(len(keys), PAIR)
        pairs["key"], pairs["count"] = keys, np.minimum(counts, 0xFFFFFFFF)
        shard = table["shard"][0].as_py()
        path = _write(folder, f"pairs-{shard}", pairs)

        one = np.ones(len(keys), np.uint32)
        by_second = _summed(second, counts, one)
        by_first = _summed(first, *(seen.astype(np.uint32) for seen in (counts == 1, counts == 2, counts > 2)))
        known = np.zeros(len(by_second[0]) + len(by_first[0]), WORD)
        mine, other = known[: len(by_second[0])], known[len(by_second[0]) :]
        mine["key"], mine["count"], mine["before"] = by_second
        other["key"], other["ones"], other["twos"], other["more"] = by_first
        part = (known["key"] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        blobs = [known[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        some = [(counts == k).sum() for k in range(1, 5)]
        rows = parts + 1
        return pa.table({"part": pa.array([*range(parts), -1 - shard], pa.int32()), "words": pa.array([*blobs, None], pa.binary()),
                         "path": pa.array([None] * parts + [path], pa.string()),
                         "counts": pa.array([None] * (rows - 1) + [[int(x) for x in some]], pa.list_(pa.int64()))})

    return merge


def _write_words(folder: str):
    def merge(table: pa.Table) -> pa.Table:
        known = _unpack(table["words"], WORD)
        merged = _summed(known["key"], *(known[name] for name in WORD.names[1:]))
        out = np.empty(len(merged[0]), WORD)
        for name, values in zip(WORD.names, merged):
            out[name] = values
        part = table["part"][0].as_py()
        before = out["before"]
        counts = [len(out), out["count"].sum(), before.sum(dtype=np.uint64), *((before == k).sum() for k in range(1, 5))]
        return pa.table({"part": pa.array([part], pa.int32()), "path": [_write(folder, f"words-{part}", out)],
                         "counts": pa.array([[int(x) for x in counts]], pa.list_(pa.int64()))})

    return merge


def discounts(counts: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, from how many have counts 1 to 4."""
    one, two, three, four = (max(1, n) for n in counts)
    share = one / (one + 2 * two)
    found = [0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0.0] + [min(k - 0.1, max(0.1, d)) for k, d in enumerate(found) if k])


class WordModel(NamedTuple):
    """Files and totals of a fitted model."""

    pairs: list[str | None]
    words: list[str | None]
    train_tokens: int
    vocabulary: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    preceding: int
    spare: float


def _local(folder: str) -> str:
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{folder}: the shared folder must be mounted as a path to be mapped into memory")
    return parts.path


def fit(docs: DataFrame, text_column: str = "text") -> WordModel:
    """Count all texts of ``docs`` and write the model under the cluster's shared work folder."""
    texts = docs.select(F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = CLASSES * max(1, -(-size // (CLASSES * SHARD_BYTES)))
    parts = max(1, shards // 4)
    folder = new_run_folder(docs.sparkSession, "word-model")
    counted = texts.mapInArrow(_count_pairs(shards), "shard int, second binary, runs binary, first binary, counts binary")
    made = stored(counted.groupBy("shard").applyInArrow(_write_pairs(_made(folder), parts),
                  "part int, words binary, path string, counts array<long>"), "pairs")
    words_made = stored(made.where("part >= 0").groupBy("part").applyInArrow(
        _write_words(_made(folder)), "part int, path string, counts array<long>"), "words")
    pair_files: list[str | None] = [None] * shards
    word_files: list[str | None] = [None] * parts
    pair_counts, word_counts = np.zeros(4, np.int64), np.zeros(7, np.int64)
    for row in made.where("part < 0").select("part", "path", "counts").collect():  # one row per shard
        pair_files[-1 - row["part"]] = row["path"]
        pair_counts += row["counts"]
    for row in words_made.collect():  # one row per part
        word_files[row["part"]] = row["path"]
        word_counts += row["counts"]
    vocabulary, train_tokens, preceding, *kinds = word_counts.tolist()
    less = discounts(kinds)
    high = vocabulary - sum(kinds[:2])
    spare = (less[1] * kinds[0] + less[2] * kinds[1] + less[3] * high) / max(1, preceding)
    return WordModel(pair_files, word_files, train_tokens, vocabulary, discounts(pair_counts.tolist()), less, preceding,
                     float(spare) if preceding else 1.0)


def _made(folder: str) -> str:
    path = _local(folder)
    os.makedirs(path, exist_ok=True)
    return path


def _look_up(files: list, place: np.ndarray, keys: np.ndarray, kind: np.dtype) -> np.ndarray:
    """The records of the keys from the files at their places; zeros where there is none."""
    out = np.zeros(len(keys), kind)
    order = np.argsort(place.astype(np.uint16) if len(files) < 1 << 16 else place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(len(files) + 1))
    for records, a, b in zip(files, cuts[:-1], cuts[1:]):
        if a < b and records is not None:
            rows = order[a:b]
            at = np.minimum(np.searchsorted(records[0], keys[rows]), len(records[0]) - 1)
            hit = records[0][at] == keys[rows]
            out[rows[hit]] = records[1][at[hit]]
    return out


def _mapped(path: str | None, kind: np.dtype):
    if path is None or not os.path.getsize(path):
        return None
    records = np.memmap(path, kind, "r")
    return records["key"], records


def _score(model: WordModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_files = [_mapped(path, PAIR) for path in model.pairs]
        word_files = [_mapped(path, WORD) for path in model.words]
        shards, parts = len(pair_files), len(word_files)
        for batch in batches:
            columns = [[], [], [], []]
            for _, found, ends in tokens(batch.column(batch.num_columns - 1)):
                kinds, place = np.unique(found, return_inverse=True)
                known = _look_up(word_files, ((kinds >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), kinds, WORD)
                count = known["count"].astype(float)
                less = model.word_discounts[np.minimum(known["before"], 3)]
                short = (known["before"] - less) / max(1, model.preceding) + model.spare / (model.vocabulary + 1)
                taken = sum(d * known[name] for d, name in zip(model.pair_discounts[1:], ("ones", "twos", "more")))
                spare = np.where(count > 0, taken / np.maximum(1, count), 1)
                base = np.log10((count + 1) / (model.train_tokens + model.vocabulary + 1))

                before = _before(found)
                at = np.concatenate([np.searchsorted(kinds, [END]), place[:-1]])
                pairs = _look_up(pair_files, _shard(before, found, shards), _pair_keys(before, found), PAIR)["count"]
                seen = (pairs - model.pair_discounts[np.minimum(pairs, 3)]) / np.maximum(1, count[at])
                starts = np.concatenate([[0], ends[:-1]])
                chance = np.log10(seen + spare[at] * short[place])
                for column, values in zip(columns, (np.ones(len(found), np.int64), (count > 0).astype(np.int64)[place],
                                                    base[place], chance)):
                    column.append(np.add.reduceat(values, starts))
            done = [np.concatenate(c) if c else np.zeros(0, k) for c, k in zip(columns, (np.int64, np.int64, float, float))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, done)],
                                             [*batch.schema.names[:-1], "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, model: WordModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities).

    ``base_score`` is that of single words with one added to every count, ``score`` that of the model;
    ``pow(10, -score / n_tokens)`` is the perplexity. A null text is empty and has only its end token.
    A model of no texts gives every word the same chance. Other input columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column).alias("_text")).mapInArrow(
        _score(model), f"`{id_column}` {kind}, n_tokens long, n_known long, base_score double, score double")
