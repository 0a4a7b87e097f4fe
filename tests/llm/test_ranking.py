"""Ranked search against scores of every document for every item, in plain integers."""

import math
import random
import re
from collections import Counter

import pytest

from feederline.llm import queries, ranking
from tests.llm.rows import DOCS, LOWER, odd_documents, prose

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def expected_ranks(docs, items, top=10):
    bags = [(d[0], Counter(terms(d[1]))) for d in docs]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    number, length = len(bags), sum(n for *_, n in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) for t in df}
    queries_ = {}
    for item, text in dict.fromkeys(items):
        queries_.setdefault(item, []).extend(terms(text))
    found = []
    for item, query in queries_.items():
        scores = []
        for doc, bag, n in bags:
            m = 100 - 75 + 75 * n * number // length
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in query if bag[t])
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        found += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("query_bytes", [1 << 25, 300])
def test_ranks_equal_scoring_everything(spark, query_bytes, monkeypatch):
    monkeypatch.setattr(ranking, "PRODUCT_ITEMS", 7)
    monkeypatch.setattr(ranking, "PRODUCT_CELLS", 500)
    rng = random.Random(3)
    docs = odd_documents()
    docs += [(1000 - i, docs[7][1], None, None, "clash", i) for i in range(25)]  # more copies than ranks
    docs += [(2000 + i, " ".join(sorted(docs[9][1].split())), None, None, None, i) for i in range(5)]  # same bag
    items = [(i, prose(rng, rng.randrange(1, 25))) for i in range(20)]
    items += [(50, docs[7][1]), (51, None), (52, ""), (53, "ÉÀ é　ß W1 w1 W1"), (54, "absent"), items[0], (1, "w3 w4"), (None, "w5 w6")]
    found = ranking.best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"),
                                   query_bytes=query_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected_ranks(docs, items)


def test_a_query_too_long_for_exact_doubles(spark):
    docs = [(i, f"a b{i} c", None, None, None, None) for i in range(30)]
    items = [(1, "a " * 5 + "b3 " * 3_000_000)]
    found = ranking.best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected_ranks(docs, items)


def test_query_over_a_folder_and_empty_tables(spark, tmp_path):
    docs, items = odd_documents(5), [(3, "w1 w2 w3"), (4, "w9")]
    for name, docs_, items_ in (("some", docs, items), ("no_documents", [], items), ("no_items", docs, [])):
        spark.createDataFrame(docs_, DOCS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(items_, "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        found = queries.best_documents(spark, f"{tmp_path}/{name}")
        assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
        assert sorted(map(tuple, found.collect()), key=str) == (expected_ranks(docs_, items_) if docs_ else [])
