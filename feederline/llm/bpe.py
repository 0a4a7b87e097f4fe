"""Byte-pair encoding of texts with the vocabulary and merges of a public tokenizer file.

A word starts as a doubly linked list of its symbols. A priority queue holds the neighbours that can
merge, lowest rank first and leftmost among equals; an entry whose symbols have changed since is stale
and skipped. So a word of n symbols costs n log n, however long it is. Decoding looks up the vocabulary
string of every token.

The file also says how texts are cleaned and cut into words before the merges; the ``tokenizers``
package applies these two rules, so words are the same as for any other user of the file.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words never cross these, so a text can be encoded piece by piece.
PIECE = re.compile(r"[^ \t\n\v\f\r]+")
REMEMBERED_PIECES, REMEMBERED_LENGTH = 500_000, 48


def merge(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Symbols after all merges; ``ranks`` has a pair as ``first << 32 | second``, ``merged`` what a rank becomes."""
    end = len(symbols)
    left, right = list(range(-1, end)), list(range(1, end + 1))
    rank_at = [ranks.get(a << 32 | b, -1) for a, b in pairwise(symbols)]  # of a symbol and its right neighbour
    rank_at.append(-1)
    queue = [rank * end + at for at, rank in enumerate(rank_at) if rank >= 0]
    heapq.heapify(queue)
    while queue:
        rank, at = divmod(heapq.heappop(queue), end)
        if rank_at[at] != rank:
            continue
        after = right[at]
        symbols[at], symbols[after], rank_at[after] = merged[rank], -1, -1
        right[at] = following = right[after]
        left[following] = at
        rank_at[at] = new = ranks.get(symbols[at] << 32 | symbols[following], -1) if following < end else -1
        if new >= 0:
            heapq.heappush(queue, new * end + at)
        before = left[at]
        if before >= 0:
            rank_at[before] = new = ranks.get(symbols[before] << 32 | symbols[at], -1)
            if new >= 0:
                heapq.heappush(queue, new * end + before)
    return [s for s in symbols if s >= 0]


class Encoder(dict):
    """Tokens of text pieces, as little-endian 32-bit integers; short pieces are remembered."""

    def __init__(self, file: str):
        super().__init__()
        tokenizer = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as stream:
            spec = json.load(stream)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] or spec["post_processor"] or any(
                model.get(key) for key in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError(f"{file} is not a plain BPE vocabulary")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError(f"{file} has special tokens that depend on what surrounds them")
        self.clean, self.cut = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.ids, self.word_end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "$^")
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.ranks = {self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        # whether a run of letters a-z is a word as it stands
        self.plain_letters = self.words(ascii_lowercase * 2) == [ascii_lowercase * 2]

    def __reduce__(self):
        return _restore, (self.__dict__,)  # without the remembered pieces

    def words(self, text: str) -> list[str]:
        """The words of a text by the file's own rules."""
        return [word for word, _ in self.cut.pre_tokenize_str(self.clean.normalize_str(text))]

    def tokens(self, piece: str) -> list[int]:
        """Tokens of a piece without special tokens."""
        plain = self.plain_letters and piece.isascii() and piece.isalpha() and piece.islower()
        found = []
        for word in [piece] if plain else self.words(piece):
            symbols = [self.ids[c] for c in word[:-1]]
            symbols.append(self.ids[word[-1] + self.word_end])
            found += merge(symbols, self.ranks, self.merged)
        return found

    def __missing__(self, piece: str) -> bytes:
        stem = piece.rstrip(".,;:!?")
        if len(stem) < len(piece) and stem[-1:].isalpha():  # marks after a letter are words of their own
            return self[stem] + self[piece[len(stem):]]
        found = []
        for part in self.split.split(piece):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found += self.tokens(part)
        packed = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Tokens of a whole text; none for a null."""
        return b"".join(map(self.__getitem__, PIECE.findall(text or "")))

    def vocabulary(self) -> list[str]:
        """The string of every token by its number."""
        numbered = {**self.ids, **self.special}
        strings = [""] * (max(numbered.values()) + 1)
        for string, number in numbered.items():
            strings[number] = string
        return strings


def _restore(state: dict) -> Encoder:
    encoder = Encoder.__new__(Encoder)
    encoder.__dict__.update(state)
    return encoder


def encode_texts(docs: DataFrame, encoder: Encoder, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``tokens`` of every row: the text's tokens as packed little-endian 32-bit integers.

    Null, empty and blank texts have no tokens. Repeated rows stay; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)  # as large as the vocabulary

    def encode(batches):
        for batch in batches:
            tokens = pa.array([shared.value.encode(t.as_py()) for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], [id_column, "tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"`{id_column}` {kind}, tokens binary")


def decode_tokens(encoded: DataFrame, encoder: Encoder, tokens_column: str = "tokens") -> DataFrame:
    """``encoded`` with a column ``decoded``: the tokens' vocabulary strings, a space between two of them."""
    shared = encoded.sparkSession.sparkContext.broadcast(encoder.vocabulary())
    place = encoded.columns.index(tokens_column)

    def decode(batches):
        for batch in batches:
            texts = [" ".join(map(shared.value.__getitem__, np.frombuffer(t.as_py() or b"", "<u4").tolist()))
                     for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit("")).schema)
