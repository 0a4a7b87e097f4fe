"""Similar texts, components and benchmark leaks against brute force."""

import random

import pytest

from feederline.llm import contamination, shingle_join
from feederline.llm.components import components
from tests.llm.rows import DOCS, LOWER, odd_documents, prose, words


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _shingles(text, size):
    w = words((text or "").translate(LOWER))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


@pytest.mark.parametrize("size, percent, part_docs", [(4, 85, 2048), (5, 80, 4), (1, 50, 8)])
def test_classes_equal_all_pairs(spark, size, percent, part_docs):
    rows = odd_documents()
    sets = {r[0]: _shingles(r[1], size) for r in rows if r[0] is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _roots(sets, links)
    found = shingle_join.similar_classes(spark.createDataFrame(rows, DOCS), size, percent, part_docs=part_docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])


def test_a_large_group_of_near_copies_is_one_class(spark):
    rng = random.Random(3)
    base = prose(rng, 300, 10_000).split()
    rows = []
    for i in range(120):
        text = list(base)
        text[rng.randrange(300)] = f"new{i}"
        rows.append((i, " ".join(text)))
    rows.append((200, " ".join(base[:200])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_classes(docs, part_docs=16).collect()}
    assert found == {**{i: 0 for i in range(120)}, 200: 200}
    assert sorted(r.doc_id for r in shingle_join.drop_similar(docs).collect()) == [0, 200]


def test_empty_table_has_no_classes(spark):
    assert shingle_join.similar_classes(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_random_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    expected = _roots({n for link in links for n in link}, links)
    found = components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in expected.items() if n != r}


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(7)
    items = [(i, prose(rng, rng.randrange(15, 60), 3000).capitalize()) for i in range(40)] + [(50, None), (51, " ")]
    clean = [(i, prose(rng, 400, 3000)) for i in range(60)] + [(90, None), (91, "")]
    leaks = [(100 + i, f"{prose(rng, i * 9)} {text.upper() if i % 2 else text} {prose(rng, 70)}") for i, text in items[:40]]
    docs = spark.createDataFrame([*clean, *leaks], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(100 + i, i) for i in range(40)]
    kept = contamination.remove_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _ in clean]
    assert contamination.find_contamination(docs, benchmark.where("item_id > 45")).count() == 0


def test_large_benchmarks_are_searched_in_several_indexes(spark):
    rng = random.Random(12)
    items = [(i, prose(rng, rng.randrange(15, 60), 3000)) for i in range(90)]
    texts = [f"{prose(rng, 100, 3000)} {items[i][1] if i % 2 else ''} {prose(rng, 80, 3000)}" for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (100, None), (101, texts[1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found(index_items):
        return {(r.doc_id, r.item_id): (round(r.score, 9), r.question_overlap, r.answer_overlap) for r in
                contamination.find_contamination(docs, benchmark, index_items=index_items).collect()}

    assert found(20) == found(1000) and {(i, i) for i in range(1, 60, 2)} | {(101, 1)} <= set(found(20))
    kept = contamination.remove_contaminated(docs, benchmark, index_items=20)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 60, 2), 100]
