"""Mixing, resharding, web archives and removal of repeated lines."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feederline.llm import line_runs, mixing, resharding, warc
from tests.llm.rows import DOCS, odd_documents, words


def test_poisson_numbers_equal_the_inverse_distribution(spark):
    rng = random.Random(6)
    for mean in (0.0, 0.3, 4.0, 900.0, 50_000.0):
        chances = sorted([1e-9, 0.5, 1 - 1e-9, *[rng.random() for _ in range(50)]])
        column = F.lit(mean)
        tabled = spark.createDataFrame([(c,) for c in chances], "chance double").withColumn("steps", mixing.poisson_steps(column))
        found = {r.chance: r.n for r in tabled.select("chance", mixing.poisson_number(
            mixing.poisson_start(column), F.col("steps"), F.col("chance")).alias("n")).collect()}
        total, k = (math.exp(-mean), 0)
        for chance in chances:
            while total < chance:
                k += 1
                total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1.0
            assert found[chance] == k, (mean, chance)


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * 100, "a" if i % 10 else "b") for i in range(4000)] + [(-1, "x", "left out"), (-2, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 3}, epochs=2.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"a", "b"}
    assert counts["a"] == pytest.approx(2000, rel=0.1) and counts["b"] == pytest.approx(6000, rel=0.1)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7), {"a": 1, "b": 3}, epochs=2.0).collect())


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS).withColumn("copy", F.lit("replaced"))
    mixed = mixing.mix_sources(docs, exponent=1.0, epochs=3.0)
    assert mixed.columns == docs.columns and None in {r.source for r in mixed.collect()}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_flow_is_the_cheapest():
    rng = random.Random(2)
    for _ in range(20):
        supply = [rng.randrange(4) for _ in range(3)]
        room = [rng.randrange(2, 5) for _ in range(3)]
        if sum(supply) > sum(room):
            continue
        price = [[rng.randrange(5) for _ in range(3)] for _ in range(3)]
        flow = resharding.cheapest_flow(supply, room, lambda i, j: price[i][j])
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        best = min((sum(price[i][j] for i, j in zip(units, to)) for to in itertools.product(range(3), repeat=len(units))
                    if all(to.count(j) <= room[j] for j in range(3))), default=0)
        assert sum(n * price[i][j] for (i, j), n in flow.items()) == best
        assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(3)] == supply


def test_shards_have_equal_bytes_and_gapless_slots(spark, tmp_path):
    rows = odd_documents(n=600)
    docs = spark.createDataFrame(rows, DOCS).withColumn("slot", F.lit("replaced"))
    placed = resharding.reshard(docs, resharding.hashed_shard(4), 4, [1] * 6)
    found = placed.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += len((r.text or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((r[1] or "").encode()) for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    resharding.write_affected(placed, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert resharding.reshard(docs.limit(0), resharding.hashed_shard(4), 4, [1] * 6).count() == 0


def test_only_affected_shards_are_rewritten(spark):
    rows = [(i, f"text {i}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    old = (F.col("doc_id") % 3).cast("int")
    size = [sum(len(text) + 8 for i, text in rows if i % 3 == shard) for shard in range(3)]
    # The first shard keeps its size, and the other two are joined and split again.
    placed = resharding.reshard(docs, old, 3, [size[0], size[1] + size[2] - 300, 300])
    found = placed.collect()
    assert sorted((r.doc_id, r.text) for r in found) == rows
    assert all((r.shard == 0) == (r.doc_id % 3 == 0) for r in found)
    assert {name.rpartition("shard=")[2][0] for name in placed.inputFiles() if "/shard=" in name} == {"1", "2"}


def test_archives_give_every_page_back(spark):
    html = [f"<p>{i} é</p>" * 40 for i in range(30)] + ["same"] * 5 + [None, "", ""]
    rows = [(i, None if i == 3 else f"http://made.up/{i}", t, "clash") for i, t in enumerate(html)] + [(None, "u", "same", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    folder = warc.archive_folder(spark)
    found = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    assert len(found) == len(rows)
    last = {t or "": i for i, t in enumerate(html)}
    for r in found:
        text = "same" if r.page_id is None else html[r.page_id] or ""
        revisit = r.page_id is not None and last[text] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", last[text]) if revisit else ("response", None))
        assert r.payload == (None if revisit else text.encode()) and r.payload_bytes == len(text.encode())
        assert r.payload_digest == warc.payload_digest(text.encode())
    empty = warc.archive_folder(spark)
    assert warc.read_archives(warc.write_archives(pages.limit(0), empty), empty).count() == 0


def test_damaged_records_are_refused():
    record = warc.build_record(1, "u", b"payload", None)
    assert warc.parse_record(record)["payload"] == b"payload"
    for damaged in (record[:-1], record.replace(b"payload\r", b"paylord\r"), b"x" + record):  # deliberately corrupted
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def _removed(rows, min_words):
    lines, gone, seen, reach = [], Counter(), defaultdict(list), 0
    for key, text in rows:
        lines += [(key, line) for line in (text or "").split("\n") if words(line)] + [(None, object())]
    for at, (key, line) in enumerate(lines):
        best = 0
        for before in seen[line] if key is not None else ():
            n = 0
            while lines[before + n][1] == lines[at + n][1]:
                n += 1
            best = max(best, n)
        if sum(len(words(lines[at + n][1])) for n in range(best)) >= min_words:
            reach = max(reach, at + best)
        if at < reach:
            gone[key] += 1
        seen[line].append(at)
    return gone


@pytest.mark.parametrize("min_words", [1, 6, 20])
def test_repeated_line_runs_equal_brute_force(spark, min_words):
    rng = random.Random(min_words)
    kinds = ["a", "b c", "d e f", " ", "g h i j k l", "m n o p q r s t u v w x y z"]
    rows = [(i, "\n".join(rng.choice(kinds) for _ in range(rng.randrange(12)))) for i in range(40)] + [(99, None)]
    docs = spark.createDataFrame([*rows, (None, "a\na")], "doc_id long, text string")
    found = line_runs.remove_repeated_lines(docs, min_words).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: r.removed_lines for r in found if r.removed_lines} == dict(_removed(rows, min_words))
    for r in found:
        text = dict(rows).get(r.doc_id, "a\na")
        assert text is r.text is None or len(r.text.split("\n")) >= len(text.split("\n")) - r.removed_lines
    assert line_runs.remove_repeated_lines(docs.limit(0)).count() == 0
