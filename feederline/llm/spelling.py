"""Spelling variants in a corpus: words that differ by one letter, and the common form of each.

Words one edit apart have nearly the same letters: their letter counts have a squared distance of 1
(a letter more) or 2 (a letter replaced). These distances come from matrix products over blocks of words,
and only pairs at most 2 apart are compared letter by letter.

The alphabet is cut into a few groups of about equally many letters, and a block holds the words with equal
counts in every group, hence of equal length. One edit changes a group's count by one, or moves one letter
to another group, so a block meets itself and few neighbours. There is a group more for every sixteenfold
vocabulary, which keeps blocks small. A large block is split, and its parts meet all their neighbours.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import log2
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederline.llm.stored import stored

LETTERS = "A-Za-zÀ-ÿ"
COUNTED_WORDS = 500_000
BLOCK_BYTES = 1 << 16
PRODUCT_ROWS = 2048
_BASE = 1 << 10
OWN, SAME_BLOCK, SAME_LENGTH, LONGER = range(4)


class _Numbers(dict):
    """Numbers words as they come, and keeps their CRC-32 and size in bytes."""

    def __init__(self):
        super().__init__()
        self.new_crcs, self.new_sizes = [], []
        self.crcs, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        letters = word.encode()
        self.new_crcs.append(zlib.crc32(letters))
        self.new_sizes.append(len(letters))
        self[word] = number = len(self)
        return number

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        self.crcs = np.append(self.crcs, np.array(self.new_crcs, np.uint32))
        self.sizes = np.append(self.sizes, np.array(self.new_sizes, np.int64))
        self.new_crcs, self.new_sizes = [], []
        return self.crcs, self.sizes


def _prefixed_crcs(numbers: _Numbers, found: list[np.ndarray], prefixes: list[bytes]) -> np.ndarray:
    """CRC-32 of each text's prefix followed by each of its words.

    What a prefix adds to a word's own CRC depends only on the word's size, so zeros of that size tell it.
    """
    crcs, sizes = numbers.arrays()
    longest = int(sizes.max(initial=0))
    out = []
    for words, prefix in zip(found, prefixes):
        start, added = zlib.crc32(prefix), np.zeros(longest + 1, np.uint32)
        size = sizes[words]
        for n in np.flatnonzero(np.bincount(size)).tolist():
            zeros = bytes(n)
            added[n] = zlib.crc32(zeros, start) ^ zlib.crc32(zeros)
        out.append(crcs[words] ^ added[size])
    return np.concatenate([np.zeros(0, np.uint32), *out])


def count_words(docs: DataFrame, least_length: int, least_count: int, id_column: str = "doc_id",
                text_column: str = "text", typo_rate: int | None = None) -> DataFrame:
    """``word`` and ``n`` of every run of letters with A-Z as a-z that is long and frequent enough.

    With ``typo_rate`` r, about one of r words loses a letter before it is counted, in all its places in a
    document: those where r divides the CRC-32 h of ``<id>:<word>`` lose letter ``h % length``.
    """
    run = re.compile(f"[{LETTERS}]+")

    def count_batch(numbers: _Numbers, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Counter]:
        texts = (t.as_py() or "" for t in batch.column(1))
        found = [np.fromiter(map(numbers.__getitem__, run.findall(t.encode().lower().decode())), np.int64)
                 for t in texts]  # bytes.lower() changes A-Z only
        places, changed = np.concatenate([np.zeros(0, np.int64), *found]), Counter()
        if typo_rate:
            prefixes = [f"{'' if i is None else i}:".encode() for i in batch.column(0).to_pylist()]
            h = _prefixed_crcs(numbers, found, prefixes)
            typo = h % typo_rate == 0
            words = list(numbers)
            for number, at in zip(places[typo].tolist(), h[typo].tolist()):
                word = words[number]
                at %= len(word)
                changed[word[:at] + word[at + 1 :]] += 1
            places = places[~typo]
        kept, n = np.unique(places, return_counts=True)
        return kept, n, changed

    def rows(counts: Counter) -> pa.RecordBatch:
        counts = {word: n for word, n in counts.items() if len(word) >= least_length}
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches):
        numbers, total, changed = _Numbers(), np.zeros(0, np.int64), Counter()
        for batch in batches:
            kept, n, typos = count_batch(numbers, batch)
            total = np.append(total, np.zeros(len(numbers) - len(total), np.int64))
            total[kept] += n
            changed.update(typos)
            if len(numbers) > COUNTED_WORDS:
                yield rows(Counter(dict(zip(numbers, total.tolist()))) + changed)
                numbers, total, changed = _Numbers(), np.zeros(0, np.int64), Counter()
        yield rows(Counter(dict(zip(numbers, total.tolist()))) + changed)

    found = docs.select(id_column, text_column).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_groups(words: DataFrame, groups: int) -> list[str]:
    """The letters in use, dealt to groups that hold about equally many letters of the words."""
    # one row per letter of the alphabet
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    dealt, load = [""] * groups, [0] * groups
    for letter, n in sorted(letters.collect(), key=lambda row: (-row[1], row[0])):
        lightest = load.index(min(load))
        dealt[lightest] += letter
        load[lightest] += n
    return [group for group in dealt if group]


class Block:
    """Words of equal length, as rows of letter codes, to be compared with others."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        alphabet = np.unique(letters)
        self.columns = np.full(256, len(alphabet))  # the last column counts letters that no word here has
        self.columns[alphabet] = np.arange(len(alphabet))
        counts = self._counts(letters)
        self.left = np.hstack([2 * counts, -(counts**2).sum(axis=1, keepdims=True), np.ones_like(counts[:, :1])])

    def _counts(self, letters: np.ndarray) -> np.ndarray:
        """How often each word has each letter."""
        width = self.columns.max() + 1
        cells = self.columns[letters] + np.arange(len(letters))[:, None] * width
        kind = np.float32 if letters.shape[1] < 2048 else np.float64  # sums of squares stay exact
        return np.bincount(cells.ravel(), minlength=len(letters) * width).reshape(-1, width).astype(kind)

    def _close(self, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows here and there whose letter counts have a squared distance of at most 2.

        An unknown letter counts at least once in the distance, so no close pair is missed.
        """
        counts = self._counts(others)
        # 2ab - a^2 - b^2 in one product
        right = np.hstack([counts, np.ones_like(counts[:, :1]), -(counts**2).sum(axis=1, keepdims=True)])
        return np.divmod(np.flatnonzero((self.left @ right.T >= -2).ravel()), len(others))

    def one_edit_apart(self, others: np.ndarray, same_block: bool) -> tuple[np.ndarray, np.ndarray]:
        """Rows (i, j) of words one edit apart; the others are as long as these words or a letter longer.

        Where the others are from the same block, each pair is found from its smaller word only.
        """
        rows, columns = self._close(others)
        a, b = self.letters[rows], others[columns]
        length = a.shape[1]
        same = a == b[:, :length]
        until = np.where(same.all(axis=1), length, same.argmin(axis=1))  # letters before the first difference
        if b.shape[1] == length:
            near = (~same).sum(axis=1) == 1
            if same_block:
                at = np.minimum(until, length - 1)[:, None]
                near &= (np.take_along_axis(a, at, 1) < np.take_along_axis(b, at, 1))[:, 0]
        else:
            shifted = (a == b[:, 1:])[:, ::-1]
            near = until + np.where(shifted.all(axis=1), length, shifted.argmin(axis=1)) >= length
        return rows[near], columns[near]


def _matrix(words: pa.Array) -> np.ndarray:
    """Words of equal length as rows of letter codes."""
    joined = b"".join(words.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(len(words), -1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart, from rows sorted by block part with a part's own words before those that it meets."""
    part = own = own_n = block = None
    for batch in batches:
        *place, step = (batch.column(c).to_numpy() for c in ("block", "length", "part", "step"))
        change = reduce(np.logical_or, (np.diff(column) != 0 for column in (*place, step)))
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            words = _matrix(batch.column("word").slice(start, end - start))
            n = batch.column("n").slice(start, end - start).to_numpy()
            key = tuple(column[start] for column in place)
            if step[start] == OWN:
                joined = part == key
                own, own_n = (np.vstack([own, words]), np.append(own_n, n)) if joined else (words, n)
                part, block = key, None
                continue
            if part != key:
                continue
            block = block or Block(own)
            for at in range(0, len(words), PRODUCT_ROWS):
                i, j = block.one_edit_apart(words[at : at + PRODUCT_ROWS], step[start] == SAME_BLOCK)
                if len(i):
                    j += at
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([w.tobytes() for w in own[i]]), pa.array(own_n[i]),
                         pa.array([w.tobytes() for w in words[j]]), pa.array(n[j])], ["a", "a_n", "b", "b_n"])


def pairs_one_edit_apart(words: DataFrame, vocabulary: int) -> DataFrame:
    """``word, n, other, other_n`` for every two words one inserted, deleted or replaced letter apart, both ways."""
    groups = letter_groups(words, max(2, round(log2(vocabulary + 1) / 4)))
    counts = [(F.length("word") - F.length(F.translate("word", group, ""))).cast("long") * _BASE**i
              for i, group in enumerate(groups)]
    blocks = words.select(F.encode("word", "ISO-8859-1").alias("word"), "n", F.length("word").alias("length"),
                          reduce(add, counts, F.lit(0)).alias("block"))
    meets = [(SAME_BLOCK, 0), *((LONGER, _BASE**i) for i in range(len(groups))),
             *((SAME_LENGTH, _BASE**i - _BASE**j) for i in range(len(groups)) for j in range(i))]

    place = ["block", "length"]
    sizes = blocks.groupBy(*place).agg(F.ceil(F.sum("length") / BLOCK_BYTES).cast("int").alias("parts"))
    own = blocks.join(sizes, place).select(
        *place, F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(OWN).alias("step"), "word", "n")
    met = F.explode(F.array(*[F.struct(F.lit(step).alias("step"), (F.col("block") - change).alias("block"),
                                       (F.col("length") - int(step == LONGER)).alias("length")) for step, change in meets]))
    met = (blocks.select("word", "n", met.alias("met")).select("word", "n", "met.*").join(sizes, place)
           .select(*place, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "step", "word", "n"))
    place.append("part")
    sorted_parts = own.unionByName(met).repartition(*place).sortWithinPartitions(*place, "step")
    found = sorted_parts.mapInArrow(_compare, "a binary, a_n long, b binary, b_n long")
    ends = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
                   F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))
    both = found.select(F.inline(ends))
    return both.withColumns({c: F.decode(c, "ISO-8859-1") for c in ("word", "other")})


def follow_forms(words: DataFrame) -> DataFrame:
    """``words(word, form)`` with a column ``root``: the last word reached by following forms.

    The reach doubles with every join, so a chain of k forms takes log2(k) of them. Forms must not form a circle.
    """
    reached = stored(words.select("word", F.coalesce("form", "word").alias("root")), "forms")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next")).where("root <> next")
        moved = reached.where("word <> root").join(ahead, "root").select("word", F.col("next").alias("new"))
        moved = stored(moved, "forms")
        if moved.isEmpty():
            return words.join(reached, "word")
        reached = stored(reached.join(moved, "word", "left").select("word", F.coalesce("new", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, dominance: int = 2,
                      id_column: str = "doc_id", text_column: str = "text", typo_rate: int | None = None) -> DataFrame:
    """Every word with its count, how many words are one edit away, and the common form it may stand for.

    ``form`` is the most frequent of these near words (of equals, the first in code-point order) if it occurs at
    least ``dominance`` times as often as the word, else null; ``root`` is where following forms ends, the word itself
    without a form. Null texts have no words; repeated rows count again; other columns are not read. An empty table
    or one without frequent words gives no rows.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, or forms could run in a circle")
    words = stored(count_words(docs, least_length, least_count, id_column, text_column, typo_rate), "words")
    pairs = pairs_one_edit_apart(words, words.count())
    best = F.min(F.when(F.col("other_n") >= dominance * F.col("n"), F.struct((-F.col("other_n")).alias("n"), "other")))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = stored(words.join(near, "word", "left").select(
        "word", F.col("best.other").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-F.col("best.n")).alias("form_n")), "variants")
    return follow_forms(found).select("word", "form", "root", "n", "n_near", "form_n")
