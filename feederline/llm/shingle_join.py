"""Exact Jaccard self-join of word-shingle sets with signature trees.

1. Every document becomes a set of hashed shingles. Documents with equal sets form one class, and
   one of them stands for it from then on.
2. Sets that share a band of min-hashes may be similar. A band's members move to the *home* of
   the band's first member, so near copies with many common bands meet once, not once per band.
   Bands are as many as it takes to leave a pair at the threshold without a common one with a
   chance under 1e-13, the order of a hash collision.
3. In each home a signature tree is built: leaves are documents, each node holds the OR of its
   members' shingle bitmaps and their range of set sizes. A dual traversal from the root drops
   node pairs whose largest possible overlap is too small, and those already in one component.
   Pairs of leaves that remain are compared exactly.

Large homes are split over tasks. All parts share a few pivots; whatever is connected to the first
pivot in its part is connected to the rest through it, and only the other documents are compared
with the remaining parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feederline.llm.components import components
from feederline.llm.stored import stored
from feederline.llm.words import mix, words

FANOUT = 8
PIVOTS = 16
_SEEDS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``size`` words, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    for part in words(texts):
        hashes, first = part.hashes, part.first
        joined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for i in range(size):
            joined = joined * np.uint64(0x100000001B3) + hashes[i : i + len(joined)]
        joined = mix(joined)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= size:
                yield np.unique(joined[start : end - size + 1])
            elif end > start:
                short = np.uint64(end - start)
                for h in hashes[start:end]:
                    short = np.uint64((int(short) * 0x100000001B3 + int(h)) & 0xFFFFFFFFFFFFFFFF)
                yield mix(np.array([short]))
            else:
                yield np.empty(0, np.uint64)


def _signed(x) -> np.ndarray:
    return np.asarray(x, np.uint64).view(np.int64)


def _describe(size: int, bands: int):
    seeds = _SEEDS[: 2 * bands, None]

    def describe(batches):
        for batch in batches:
            n, marks, keys = [], [], []
            for s in shingle_sets(batch.column(1), size):
                n.append(len(s))
                marks.append((s.sum(dtype=np.uint64), mix(s ^ _SEEDS[-1]).sum(dtype=np.uint64)))
                if len(s):
                    low = np.full(2 * bands, np.uint64(0xFFFFFFFFFFFFFFFF))
                    for at in range(0, len(s), 4096):
                        np.minimum(low, (s[at : at + 4096] * seeds).min(axis=1), out=low)
                    keys.append(_signed(mix(low[::2] * np.uint64(3) + low[1::2] + seeds[:bands, 0])))
                else:
                    keys.append(None)
            marks = np.array(marks, np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(_signed(marks[:, 0].copy())),
                 pa.array(_signed(marks[:, 1].copy())), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "mark_a", "mark_b", "bands"])

    return describe


class _SignatureTree:
    """Documents of one home; ``link`` joins the components of all pairs over the threshold."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sets = sets = sorted(sets, key=lambda s: (s[0], len(s)))
        self.root = np.arange(len(sets))
        width = 1 << max(6, min(17, int(max(map(len, sets)) * 4).bit_length()))
        bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, s in zip(bits, sets):
            one = np.zeros(width, bool)
            one[s >> np.uint64(65 - width.bit_length())] = True
            row[:] = np.packbits(one).view(np.uint64)
        sizes = np.array([len(s) for s in sets])
        hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def _may_overlap(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether some pair below nodes a and b can reach the threshold."""
        bits, low, high, hidden = self.levels[level]
        out = np.empty(len(a), bool)
        step = max(1, (1 << 20) // bits.shape[1])
        for i in range(0, len(a), step):
            x, y = a[i : i + step], b[i : i + step]
            most = np.minimum(high[x], high[y])
            shared = np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64)
            most = np.minimum(most, shared + np.minimum(hidden[x], hidden[y]))
            out[i : i + step] = (100 + self.percent) * most >= self.percent * (low[x] + low[y])
        return out

    def _find(self, x: int) -> int:
        root = self.root
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist()):
            p, q = self._find(x), self._find(y)
            if p != q:
                both = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
                if 100 * both >= self.percent * (len(self.sets[x]) + len(self.sets[y]) - both):
                    self.root[max(p, q)] = min(p, q)

    def _unsettled(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether nodes a and b still have members in different components."""
        while (self.root[self.root] != self.root).any():
            self.root = self.root[self.root]
        low = high = self.root
        for _ in range(level):
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
        return (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])

    def link(self) -> np.ndarray:
        """Component of every set, as the index of one member in ``sets``."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            keep = self._may_overlap(level, a, b)
            a, b = a[keep], b[keep]
            first_a, first_b = a * FANOUT**level, b * FANOUT**level
            near = np.flatnonzero((a != b) & self._unsettled(level, a, b))
            near = near[self._may_overlap(0, first_a[near], first_b[near])]
            self._compare(first_a[near], first_b[near])
            keep = self._unsettled(level, a, b)
            a, b = a[keep], b[keep]
            i, j = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            a, b = (a[:, None] * FANOUT + i).ravel(), (b[:, None] * FANOUT + j).ravel()
            keep = (a <= b) & (b < len(self.levels[level - 1][0]))
            a, b = a[keep], b[keep]
        a, b = a[a != b], b[a != b]
        keep = self._unsettled(0, a, b)
        a, b = a[keep], b[keep]
        keep = self._may_overlap(0, a, b)
        self._compare(a[keep], b[keep])
        self._unsettled(0, a[:0], b[:0])
        return self.root


def _link_home(size: int, percent: int):
    """For one part of a home: each document with a linked one, and whether it is settled."""

    def link(table: pa.Table) -> pa.Table:
        column = table["text"].combine_chunks()
        ids = table["id"].to_numpy()
        sets = list(shingle_sets(column, size))
        tagged = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
        root = _SignatureTree(sets, percent).link()
        ids = ids[tagged]
        main = root[np.flatnonzero(ids == table["home"][0].as_py())[:1]]
        settled = np.isin(root, main)
        n = len(ids)
        return pa.table({"home": pa.array(np.full(n, table["home"][0].as_py())), "a": pa.array(ids),
                         "b": pa.array(ids[root]), "settled": pa.array(settled)})

    return link


def similar_classes(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text", part_docs: int = 2048, part_bytes: int = 16 << 20) -> DataFrame:
    """Each document's shingle count and the component of documents it is linked with.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their shingle sets A and
    B. Returns ``id_column``, ``n_shingles`` and ``component_id`` (the smallest id reachable over links,
    its own included), one row per input row; other input columns are not read. A null or blank text has
    no shingles and links with nothing, like a row whose id is null (its component is null). Rows that
    repeat an id are parts of one document: they share its links.

    A part of a home holds about ``part_docs`` documents or ``part_bytes`` of text.
    """
    bands = math.ceil(math.log(1e-13) / math.log(1 - (percent / 100) ** 2)) if percent < 100 else 1
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = stored(texts.mapInArrow(_describe(words_per_shingle, bands), "id long, n_shingles long, "
                                        "mark_a long, mark_b long, bands array<long>"), "shingle-sets")
    classes = stored(described.where("n_shingles > 0 and id is not null").groupBy("mark_a", "mark_b")
                     .agg(F.min("id").alias("first_id"), F.first("bands").alias("bands"),
                          F.first("n_shingles").alias("n")), "shingle-classes")
    banded = classes.select(F.col("first_id").alias("id"), "n", F.explode("bands").alias("band"))
    leader = F.min(F.struct(F.xxhash64("id").alias("rank"), "id"))
    shared = banded.groupBy("band").agg(leader["id"].alias("home"), F.count("*").alias("members"))
    # All these tables grow with the corpus, so they are joined by shuffles whatever their size.
    members = stored(banded.join(shared.where("members > 1").hint("merge"), "band").select("home", "id", "n").distinct(), "homes")

    # The texts that share a home are taken out once; the steps below read no others.
    wanted = members.select("id").distinct()
    texts = stored(texts.join(wanted.hint("merge"), "id", "left_semi"), "home-texts")
    parts = members.groupBy("home").agg(F.ceil(F.greatest(
        F.count("*") / part_docs, F.sum("n") * 8 / part_bytes)).cast("int").alias("parts"))
    parts = parts.where("parts > 1")
    placed = members.join(parts, "home", "left").select(
        "home", "id", F.coalesce(F.expr("pmod(xxhash64(id, home), parts)"), F.lit(0)).cast("int").alias("part"), "parts")
    placed = stored(placed, "placed")
    split = placed.where("parts is not null")
    rank = F.row_number().over(Window.partitionBy("home").orderBy(F.col("id") != F.col("home"), F.xxhash64("id")))
    pivots = (split.withColumn("rank", rank).where(F.col("rank") <= PIVOTS)
              .select("home", "id", F.explode(F.expr("sequence(0, parts - 1)")).alias("part")))
    one = placed.select("home", "id", "part").unionByName(pivots).distinct()
    work = _link_home(words_per_shingle, percent)
    schema = "home long, a long, b long, settled boolean"
    links = stored(one.join(texts.hint("merge"), "id").groupBy("home", "part").applyInArrow(work, schema), "links")

    every = links.select("a", "b")
    if not split.isEmpty():
        # A document that no part connected to the first pivot meets all parts of its home.
        open_ids = (links.join(split.select("home").distinct(), "home", "left_semi").groupBy("home", F.col("a").alias("id"))
                    .agg(F.max("settled").alias("settled")).where(~F.col("settled")))
        count = open_ids.groupBy("home").agg(F.ceil(F.count("*") / part_docs).cast("int").alias("blocks"))
        count = count.join(split.groupBy("home").agg(F.first("parts").alias("parts")), "home")
        asked = (open_ids.join(count, "home").withColumn("block", F.expr("pmod(xxhash64(id), blocks)").cast("int"))
                 .select("home", "id", "block", F.explode(F.expr("sequence(0, parts - 1)")).alias("part")))
        held = (split.select("home", "id", "part").join(count, "home")
                .select("home", "id", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "part"))
        pairs = asked.unionByName(held.select(*asked.columns)).distinct()
        rest = pairs.join(texts.hint("merge"), "id").groupBy("home", "part", "block").applyInArrow(work, schema)
        every = every.unionByName(stored(rest, "links").select("a", "b"))

    roots = components(every).select(F.col("node").alias("first_id"), "root")
    named = classes.select("mark_a", "mark_b", "first_id").join(roots, "first_id", "left").select(
        "mark_a", "mark_b", F.coalesce("root", "first_id").alias("component"))
    found = described.select("id", "n_shingles", "mark_a", "mark_b").join(named.hint("merge"), ["mark_a", "mark_b"], "left")
    return found.select(F.col("id").alias(id_column), "n_shingles", F.when(
        (F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"))


def drop_similar(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each component of similar ones.

    Documents without words, and rows without an id, all stay.
    """
    found = similar_classes(docs, words_per_shingle, percent, id_column, text_column)
    others = found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(others.hint("merge"), id_column, "left_anti").select(*docs.columns)
