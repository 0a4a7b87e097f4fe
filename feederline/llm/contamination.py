"""Benchmark items inside training texts, found with a BM25 index and block-max WAND.

The index holds the test items; every passage of every text is a query. Weights are divided by an
item's own score, so 1 stands for the whole item and one threshold fits short and long items.

Postings are kept per block of items with the block's largest weight. An item's commonest terms, up
to a share of its weight, have no such posting and enter its block's bound as a constant, so common
words cost nothing. Most passages hold too few of the other terms to reach the threshold in any
block; the blocks that remain are scored exactly, and matches over the threshold are verified by
comparing words with the item's question and its answer.

The index is broadcast. A benchmark of more than ``INDEX_ITEMS`` items gets several indexes of about that
size, and every text is searched with each; they weigh terms by the whole benchmark, so the matches are
those of a single index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederline.llm.words import mix, words

INDEX_ITEMS = 100_000
BLOCK_ITEMS, MAX_BLOCKS = 8, 256
COMMON_SHARE = 0.3
ANSWER_PART = 0.25
K1, B = 1.2, 0.75


class Item(NamedTuple):
    """Word hashes of an item's question and answer."""

    item_id: int
    question: np.ndarray
    answer: np.ndarray


class Totals(NamedTuple):
    """What an item's weights depend on besides the item: terms and how many items hold each, and lengths."""

    terms: np.ndarray
    held: np.ndarray
    items: int
    words: int
    longest: int


def _totals(items: list[Item], before: Totals | None = None) -> Totals:
    """Totals of the items, added to those ``before``."""
    before = before or Totals(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0, 0)
    sizes = [len(item.question) + len(item.answer) for item in items]
    found = [np.unique(np.concatenate([item.question, item.answer])) for item in items]
    terms, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    merged, place = np.unique(np.concatenate([before.terms, terms]), return_inverse=True)
    held = np.bincount(place, np.concatenate([before.held, counts]), len(merged)).astype(np.int64)
    return Totals(merged, held, before.items + len(items), before.words + sum(sizes), max([before.longest, *sizes]))


class BenchmarkIndex:
    """Postings of terms with weights per item, and their maxima per block of items."""

    def __init__(self, items: list[Item], totals: Totals):
        self.items = items
        bags = [np.concatenate([item.question, item.answer]) for item in items]
        self.stride = totals.longest
        counted = [np.unique(bag, return_counts=True) for bag in bags]
        terms = np.concatenate([t for t, _ in counted])
        times = np.concatenate([n for _, n in counted]).astype(float)
        owner = np.repeat(np.arange(len(items)), [len(t) for t, _ in counted])
        self.terms, place, held = np.unique(terms, return_inverse=True, return_counts=True)
        lengths = np.array([len(bag) for bag in bags], float)
        everywhere = totals.held[np.searchsorted(totals.terms, self.terms)]
        rarity = np.log(1 + (totals.items - everywhere + 0.5) / (everywhere + 0.5))[place]
        weight = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * (lengths * totals.items / totals.words)[owner]))
        weight /= np.bincount(owner, weight)[owner]

        order = np.argsort(place, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.concatenate([[0], np.cumsum(held)])
        self.blocks = min(MAX_BLOCKS, -(-len(items) // BLOCK_ITEMS))
        self.block_of = np.arange(len(items)) * self.blocks // len(items)

        order = np.lexsort((-held[place], owner))
        so_far = np.cumsum(weight[order])
        so_far -= np.repeat(np.arange(len(items)), np.bincount(owner))  # an item's weights add up to 1
        common = np.empty(len(place), bool)
        common[order] = so_far <= COMMON_SHARE
        self.common = np.zeros(self.blocks)
        np.maximum.at(self.common, self.block_of, np.bincount(owner, weight * common, len(items)))
        keys, posting = np.unique((place * self.blocks + self.block_of[owner])[~common], return_inverse=True)
        self.most = np.zeros(len(keys))
        np.maximum.at(self.most, posting, weight[~common])
        term, self.block = np.divmod(keys, self.blocks)
        self.postings = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def passages(self, hashes: np.ndarray, first: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Passages that may reach the threshold: text, start, end and the blocks in question.

        Passages are twice as long as the longest item and overlap by half, so one holds any item whole.
        """
        sizes = np.diff(first)
        pieces = np.maximum(1, -(-sizes // self.stride))
        text = np.repeat(np.arange(len(sizes)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = first[:-1][text] + number * self.stride
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero((self.terms[at] == hashes) & (np.diff(self.postings) > 0)[at])
        piece = np.searchsorted(starts, known, "right") - 1
        # a term counts once in a piece
        piece, term = np.divmod(np.unique(piece * len(self.terms) + at[known]), len(self.terms))
        many = np.diff(self.postings)[term]
        posting = np.arange(many.sum()) + np.repeat(self.postings[term] - np.cumsum(many) + many, many)
        sums = np.bincount(np.repeat(piece, many) * self.blocks + self.block[posting], self.most[posting],
                           (len(starts) + 1) * self.blocks).reshape(-1, self.blocks)
        joined = np.append(text[1:] == text[:-1], False)
        possible = sums[:-1] + sums[1:] * joined[:, None] + self.common >= threshold
        for i in np.flatnonzero(possible.any(axis=1)).tolist():
            end = min(int(starts[i]) + 2 * self.stride, int(first[text[i] + 1]))
            yield int(text[i]), int(starts[i]), end, possible[i]

    def scores(self, passage: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Every item's score for the passage; zero outside the given blocks."""
        terms = np.unique(passage)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        at = at[self.terms[at] == terms]
        rows = np.concatenate([np.arange(0), *(np.arange(self.first[t], self.first[t + 1]) for t in at)])
        rows = rows[blocks[self.block_of[self.owner[rows]]]]
        return np.bincount(self.owner[rows], self.weight[rows], len(self.items))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = mix(out) + hashes[i : i + len(out)]
    return out


def overlap(part: np.ndarray, passage: np.ndarray, size: int) -> float:
    """Share of the part's runs of ``size`` words that the passage has; 1 for an empty part."""
    if not len(part):
        return 1.0
    size = min(size, len(part))
    return float(np.isin(_runs(part, size), _runs(passage, size)).mean()) if len(passage) >= size else 0.0


def build_indexes(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
                  answer_column: str | None = None, index_items: int = INDEX_ITEMS) -> Iterator[BenchmarkIndex]:
    """Indexes of about ``index_items`` items each, which together hold all items.

    Without an answer column an item's last quarter stands for its answer. Items without words are left
    out; there is no index when nothing is left.
    """
    columns = [id_column, text_column, *([answer_column] if answer_column else [])]
    blocks = max(1, -(-benchmark.count() // index_items))

    def split(column) -> list[np.ndarray]:
        return [p.hashes[a:b] for p in words(pc.utf8_lower(column.combine_chunks())) for a, b in zip(p.first[:-1], p.first[1:])]

    def read(block: int) -> list[Item]:
        mine = F.pmod(F.xxhash64(*columns), F.lit(blocks)) == block
        rows = benchmark.select(*columns).where(mine).orderBy(*columns).toArrow()  # about index_items rows
        texts = split(rows[1])
        if answer_column:
            parts = list(zip(texts, split(rows[2])))
        else:
            parts = [(t[: len(t) - int(len(t) * ANSWER_PART)], t[len(t) - int(len(t) * ANSWER_PART) :]) for t in texts]
        return [Item(i, *part) for i, part in zip(rows[0].to_pylist(), parts) if len(part[0]) + len(part[1])]

    totals = None
    for block in range(blocks):
        items = read(block)
        totals = _totals(items, totals)
    for block in range(blocks):
        items = items if blocks == 1 else read(block)
        if items:
            yield BenchmarkIndex(items, totals)


def _search(index: BenchmarkIndex, texts: pa.Array, threshold: float, question_share: float,
            answer_share: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(row, item, score, question overlap, answer overlap) of the verified matches of a batch."""
    for part in words(pc.utf8_lower(texts)):
        for text, start, end, blocks in index.passages(part.hashes, part.first, threshold):
            passage = part.hashes[start:end]
            scores = index.scores(passage, blocks)
            for i in np.flatnonzero(scores >= threshold).tolist():
                item = index.items[i]
                question, answer = overlap(item.question, passage, 5), overlap(item.answer, passage, 1)
                if question >= question_share and answer >= answer_share:
                    yield part.rows.start + text, item.item_id, float(scores[i]), question, answer


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, question_share: float = 0.6,
                       answer_share: float = 0.5, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", index_items: int = INDEX_ITEMS) -> DataFrame:
    """A row for each document and benchmark item that the document contains.

    ``score`` is the best passage's share of the item's own BM25 score; the passage also has at least
    ``question_share`` of the question's five-word runs and ``answer_share`` of the answer's words. Case
    doesn't matter. Null and empty texts contain nothing, and neither does any text when the benchmark
    is empty. Rows that repeat an id are reported together. Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, item long, score double, question_overlap double, answer_overlap double"
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def search_with(shared):
        def search(batches):
            for batch in batches:
                found = list(_search(shared.value, batch.column(1), threshold, question_share, answer_share))
                rows, *rest = zip(*found) if found else [[]] * 5
                kinds = (pa.int64(), pa.float64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, rest, kinds)],
                                                 ["id", "item", "score", "question_overlap", "answer_overlap"])

        return search

    context = docs.sparkSession.sparkContext
    found = [texts.mapInArrow(search_with(context.broadcast(index)), schema)
             for index in build_indexes(benchmark, item_column, index_items=index_items)]
    found = reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)
    return found.groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column)).agg(
        *[F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, question_share: float = 0.6,
                        answer_share: float = 0.5, text_column: str = "text", item_column: str = "item_id",
                        index_items: int = INDEX_ITEMS) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; see ``find_contamination``."""
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(index) for index in build_indexes(benchmark, item_column, index_items=index_items)]

    def part(index, place: int, contaminated: bool):
        def choose(batches):
            for batch in batches:
                found = np.zeros(batch.num_rows, bool)
                found[[row for row, *_ in _search(index.value, batch.column(place), threshold, question_share, answer_share)]] = True
                yield batch.filter(pa.array(found == contaminated))

        return choose

    if len(shared) < 2:
        return docs.mapInArrow(part(shared[0], docs.columns.index(text_column), False), docs.schema) if shared else docs
    # a worker holds one index at a time: each search names the texts to drop by their digest
    texts = docs.select(F.col(text_column).alias("text"))
    found = reduce(DataFrame.unionAll, [texts.mapInArrow(part(index, 0, True), "text string") for index in shared])
    dropped = found.select(F.sha2("text", 256).alias("_digest")).distinct()
    return docs.join(dropped, F.sha2(F.col(text_column), 256) == F.col("_digest"), "left_anti")
