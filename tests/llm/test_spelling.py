"""Spelling variants against a comparison of all pairs."""

import random
import re
import zlib
from collections import Counter

import pytest

from feederline.llm import queries, spelling
from tests.llm.rows import DOCS, LOWER


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(rows, typo_rate=97):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % typo_rate == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    found = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(found)


def misspelt_documents(seed, alphabet, length=(4, 9)):
    """Made-up texts of random words, many of them a few letters off a common one."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(alphabet, k=rng.randint(*length))) for _ in range(60)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randrange(80)):
            word = words[min(int(rng.expovariate(0.08)), 59)]
            for _ in range(rng.choice([0, 0, 0, 1, 2])):
                at = rng.randrange(len(word) + 1)
                word = word[:at] + rng.choice(["", rng.choice(alphabet[:4])]) + word[at + rng.randrange(2) :]
            text.append(rng.choice([word, word.upper(), word.capitalize()]))
        rows.append((i, rng.choice([" ", "-", "1 "]).join(text), None, None, "clash", i))
    return [*rows, (900, None, None, None, None, None), (901, "", None, None, None, None), rows[3], rows[3],
            (902, " ".join(["x" * 3000, "x" * 3001, "x" * 2999 + "y"] * 3), None, None, None, None)]


@pytest.mark.parametrize("alphabet", ["abcdeé÷ßÉ", "ab", "etaoinshrdlucmfwypvbgkqjxzáéíóúñÑüöä"])
def test_variants_equal_a_comparison_of_all_pairs(spark, tmp_path, monkeypatch, alphabet):
    monkeypatch.setattr(spelling, "BLOCK_BYTES", 200)  # many parts to a block
    rows = misspelt_documents(len(alphabet), alphabet)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.word_variants(spark, str(tmp_path))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = expected_variants(rows)
    assert any(form != root for _, form, root, *_ in expected if form)
    assert sorted(map(tuple, found.collect())) == expected


def test_no_words(spark):
    for rows in ([], [(1, None, None, None, None, None), (2, "a b c", None, None, None, None)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, DOCS)).count() == 0
