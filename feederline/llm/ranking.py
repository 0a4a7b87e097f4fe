"""The best documents for every item of a query set, by an integer form of BM25.

Only the items' own terms matter to a score, so a document is reduced to how often it has each of them, and
to its length norm. Copies and near copies often agree in both: such a class is scored once, found by grouping
on the whole vector. The scores of many classes for many items are one matrix product. An item's best
documents lie in its best classes, which are then expanded to their members by ascending id.

A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with N documents that have terms, df of them the
term. A document of n terms has the norm ``m = 25 + 75 n N div L``, with L terms in all documents. It scores
``weight * (10^9 tf div (1000 tf + 8 m))`` for each term of the item, repeats included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederline.llm.stored import stored

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")  # of UTF-8 text with A-Z as a-z
QUERY_BYTES = 1 << 25
PRODUCT_ITEMS, PRODUCT_CELLS = 512, 1 << 23
_PAIR = np.dtype([("term", "<u4"), ("tf", "<u4")])


class Items(NamedTuple):
    """Items, their terms by number, and entries (item, term, times) in the order of the items."""

    ids: list
    kind: str
    terms: dict[bytes, int]
    item: np.ndarray
    term: np.ndarray
    times: np.ndarray


def read_items(items: DataFrame, item_column: str, text_column: str, query_bytes: int) -> Iterator[Items]:
    """All items, about ``query_bytes`` of text at a time.

    Repeated rows count once; different texts of one item are one query.
    """
    texts = items.select(item_column, text_column).where(F.length(text_column) > 0).distinct()
    blocks = max(1, -(-(texts.agg(F.sum(F.octet_length(text_column))).first()[0] or 0) // query_bytes))
    for block in range(blocks):
        mine = texts.where(F.pmod(F.xxhash64(item_column), F.lit(blocks)) == block).collect()
        ids, terms, found = {}, {}, []
        for item, text in mine:
            number = ids.setdefault(item, len(ids))
            found += [(number, terms.setdefault(t, len(terms))) for t in TERM.findall(text.encode().lower())]
        if found:
            entries, times = np.unique(np.array(found, np.int64), axis=0, return_counts=True)
            yield Items(list(ids), items.schema[item_column].dataType.simpleString(), terms, entries[:, 0], entries[:, 1], times)


def _term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc``, ``n`` and ``tf`` (packed pairs of item term and count) of every document with terms."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        for batch in batches:
            find, rows = shared.value.get, []
            for at, text in enumerate(batch.column(1).cast(pa.large_binary())):
                found = TERM.findall((text.as_py() or b"").lower())
                if found:
                    known = np.fromiter(map(find, found, repeat(-1)), np.int64)
                    term, tf = np.unique(known[known >= 0], return_counts=True)
                    pairs = np.empty(len(term), _PAIR)
                    pairs["term"], pairs["tf"] = term, tf
                    rows.append((at, len(found), pairs.tobytes()))
            at, n, tf = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(n, pa.int64()), pa.array(tf, pa.binary())],
                ["doc", "n", "tf"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc {kind}, n long, tf binary")


def _unpack(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every entry of packed vectors."""
    pairs = np.frombuffer(b"".join(vectors.to_pylist()), _PAIR)
    sizes = pc.binary_length(vectors).to_numpy(zero_copy_only=False) // _PAIR.itemsize
    return np.repeat(np.arange(len(vectors)), sizes), pairs["term"].astype(np.int64), pairs["tf"].astype(np.int64)


def _documents_with(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the items' terms."""
    def count(batches):
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(_unpack(batch.column(0))[1], minlength=terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "df"])

    found = vectors.select("tf").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).toArrow()
    held = np.zeros(terms, np.int64)
    held[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return held


class Scorer:
    """Best classes of each item, as long as a better one can still come."""

    def __init__(self, items: Items, weights: np.ndarray, top: int):
        self.items, self.top = items, top
        self.value = weights[items.term] * items.times
        self.enough = np.ones(len(items.ids), np.int64)  # the top-th best score so far

    def _scores(self, start: int, end: int, row: np.ndarray, term: np.ndarray, part: np.ndarray, rows: int) -> np.ndarray:
        """Scores of all rows for the items from ``start`` to ``end``."""
        mine = slice(*np.searchsorted(self.items.item, [start, end]))
        terms, place = np.unique(self.items.term[mine], return_inverse=True)
        value = np.zeros((len(terms), end - start), np.int64)
        value[place, self.items.item[mine] - start] = self.value[mine]
        if value.sum(axis=0).max(initial=0) * 10**6 < 2**53:  # then every sum is exact in doubles
            value = value.astype(np.float64)
        at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
        known = terms[at] == term
        row, at, part = row[known], at[known], part[known]
        scores = np.empty((rows, end - start), np.int64)
        step = max(1, PRODUCT_CELLS // len(terms))
        for first in range(0, rows, step):
            some = slice(*np.searchsorted(row, [first, first + step]))
            parts = np.zeros((min(step, rows - first), len(terms)), value.dtype)
            parts[row[some] - first, at[some]] = part[some]
            scores[first : first + step] = parts @ value
        return scores

    def best(self, m: np.ndarray, vectors: pa.Array, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(row, item, score) of the rows that may be among an item's best; ``order`` ranks equal scores."""
        row, term, tf = _unpack(vectors)
        part = 10**9 * tf // (1000 * tf + 8 * m[row])
        for start in range(0, len(self.items.ids), PRODUCT_ITEMS):
            end = min(start + PRODUCT_ITEMS, len(self.items.ids))
            scores = self._scores(start, end, row, term, part, len(m))
            if len(m) >= self.top:
                kth = np.partition(scores, len(m) - self.top, axis=0)[len(m) - self.top]
                self.enough[start:end] = np.maximum(self.enough[start:end], kth)
            rows, items = np.nonzero(scores >= self.enough[start:end])
            found = scores[rows, items]
            sorted_ = np.lexsort((order[rows], -found, items))
            rows, items, found = rows[sorted_], items[sorted_], found[sorted_]
            first = np.searchsorted(items, items)
            keep = np.arange(len(items)) - first < self.top
            yield rows[keep], items[keep] + start, found[keep]


def _best_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """``item, score, doc, m, tf`` of at least the ``top`` best classes of every item."""
    shared = classes.sparkSession.sparkContext.broadcast((items._replace(terms={}), weights))

    def score(batches):
        scorer = Scorer(*shared.value, top)
        for batch in batches:
            order = np.empty(batch.num_rows, np.int64)
            order[pc.sort_indices(batch.column(0), null_placement="at_start").to_numpy()] = np.arange(batch.num_rows)
            for rows, item, found in scorer.best(batch.column(1).to_numpy(), batch.column(2), order):
                kept = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(found), *kept.columns], ["item", "score", "doc", "m", "tf"])

    kind = classes.schema["doc"].dataType.simpleString()
    return classes.select("doc", "m", "tf").mapInArrow(score, f"item long, score long, doc {kind}, m long, tf binary")


def _first(df: DataFrame, by: list[str], order: list, top: int, rank: str = "rank") -> DataFrame:
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank) <= top)


def _rank(docs: DataFrame, items: Items, top: int) -> DataFrame:
    vectors = stored(_term_counts(docs, items.terms), "term-counts")
    total, length = vectors.agg(F.count("*"), F.sum("n")).first()
    held = _documents_with(vectors, len(items.terms))
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * held + 1))).astype(np.int64)

    norm = F.expr(f"25 + (75 * n * {total}L) div {length or 1}L")
    vectors = vectors.where(F.length("tf") > 0).select("doc", norm.alias("m"), "tf")
    classes = vectors.groupBy("m", "tf").agg(F.min(F.struct("doc")).alias("least")).select("least.doc", "m", "tf")
    order = [F.desc("score"), F.asc("doc")]
    best = stored(_first(_best_classes(classes, items, weights, top), ["item"], order, top).drop("doc", "rank"), "best-classes")
    members = _first(vectors.join(best.select("m", "tf").distinct(), ["m", "tf"]), ["m", "tf"], [F.asc("doc")], top).drop("rank")
    ranked = _first(best.join(members, ["m", "tf"]), ["item"], order, top)
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), f"item long, id {items.kind}")
    return ranked.join(names, "item").select("id", F.col("rank").cast("int").alias("rank"), "doc", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``item_column, rank, id_column, score``: the ``top`` best documents of every item, equal scores by ascending id.

    A score is above 0, so an item may have fewer rows, or none if it has no text. Documents that repeat a row or an
    id are ranked one by one. Null and empty texts have no terms. Other columns are not read. Query sets beyond
    ``query_bytes`` are ranked in several passes over the documents.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    found = [_rank(texts, part, top) for part in read_items(items, item_column, item_text_column, query_bytes)]
    if not found:
        kinds = [df.schema[c].dataType.simpleString() for df, c in ((items, item_column), (docs, id_column))]
        return docs.sparkSession.createDataFrame([], "`{}` {}, rank int, `{}` {}, score long".format(item_column, kinds[0], id_column, kinds[1]))
    return reduce(DataFrame.unionAll, found).toDF(item_column, "rank", id_column, "score")
