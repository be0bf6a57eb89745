"""Near duplicates, components and vector searches against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalstats.llm import approximate_search, exact_search, near_duplicates
from vitalstats.llm.components import connected_components


def smallest_reachable(nodes, links):
    part = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            if part[a] != low or part[b] != low:
                part[a] = part[b] = low
                changed = True
    return part


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(20, 60)] + [(60, 59), (7, 7), (7, 7), (9, 8), (9, 8), (3, None)]
    want = smallest_reachable({n for link in links for n in link if n is not None}, [x for x in links if None not in x])
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in want.items() if n != c}


def shingle_set(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set()


def brute_groups(rows, words, percent):
    sets = {doc: shingle_set(text, words) for doc, text in rows}
    docs = sorted(sets)
    links = [(a, b) for i, a in enumerate(docs) for b in docs[i + 1:]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return sets, smallest_reachable(docs, links)


def edited_copies(rng, count, length):
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=length)
    for _ in range(count):
        copy = list(base)
        for _ in range(rng.randint(0, length // 40)):
            copy[rng.randrange(length)] = rng.choice(words)
        yield " ".join(copy)


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, words, percent):
    # Small blocks, so that groups are cut and compared in pairs of blocks.
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    rng = random.Random(words)
    made = [t for _ in range(6) for t in edited_copies(rng, 25, rng.randint(60, 200))]
    rows = list(enumerate(made + [None, "", " \t", "one two", "ONE  two", "one", "café a b", "cafÉ a b", "long " * 20_000]))
    sets, want = brute_groups(rows, words, percent)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("x"))
    out = near_duplicates.near_duplicates(docs, words=words, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in out} == {
        d: (len(sets[d]), want[d], want[d] == d) for d in sets}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(5, text, 1), (2, text, 2), (2, text, 2), (8, "other", 3), (None, "no id", 4), (None, "no id", 5), (9, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    out = near_duplicates.without_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in out.collect()) == ["2", "8", "9", "None"]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).collect() == []


def test_rows_with_shared_or_missing_ids_are_compared_by_text(spark):
    first, second = [" ".join(f"{w}{i}" for i in range(60)) for w in ("word", "term")]
    rows = [(1, first, 1), (5, first + " end", 2), (5, second, 3), (None, "no id " + second, 4), (None, "x " * 9, 5), (7, " ", 6), (7, " ", 7)]
    rows += [(None, " ".join(f"other{i}" for i in range(60)) + end, 8) for end in ("", " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    assert sorted(r["place"] for r in near_duplicates.without_near_duplicates(docs).collect() if r["place"] < 6) == [1, 3, 5]
    assert sorted(r["place"] for r in near_duplicates.without_near_duplicates(docs).collect() if r["place"] > 5) in ([6, 8], [7, 8])


def brute_search(rows, k):
    width = max(len(v) for _, v in rows)
    full = {key: np.pad(np.array(v, float), (0, width - len(v))) for key, v in rows}
    best = defaultdict(list)
    for query in (q for q in full if q % 20 == 0):
        scores = sorted((-float(full[query] @ v), key) for key, v in full.items() if key != query)[:k]
        best[query] = [(key, pytest.approx(-s)) for s, key in scores]
    return best


def found_by_query(rows):
    best = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["query"], r["rank"])):
        assert r["rank"] == len(best[r["query"]]) + 1
        best[r["query"]].append((r["key"], r["score"]))
    return best


ODD_VECTORS = [(1000, None), (1001, []), (1002, [1.0, None]), (1003, [float("nan"), 1.0]), (1004, [float("inf")]), (None, [1.0, 2.0])]


def is_query(key):
    return F.col(key) % 20 == 0


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 6)]) for i in range(400)] + [(400, [3.0, 1.0]), (401, [3.0] * 6), (402, [3.0] * 6)]
    table = spark.createDataFrame(rows + ODD_VECTORS, "id long, v array<double>").withColumn("score", F.lit(0))
    found = found_by_query(exact_search.top_inner_products(table, "id", "v", is_query, 7).collect())
    assert found == brute_search(rows, 7)
    assert exact_search.top_inner_products(table.limit(0), "id", "v", is_query).collect() == []


def test_sums_beyond_double_precision_stay_exact():
    queries, rows = np.array([[1 << 40, 1]]), np.array([[1 << 20, i] for i in range(100)])
    at = next(exact_search.search_lists(queries, rows, np.zeros((1, 100), bool), 3))
    assert {97, 98, 99} <= set(at)


def test_approximate_search_finds_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(approximate_search, "LIST_ROWS", 300)
    monkeypatch.setattr(approximate_search, "SHELF_ROWS", 500)
    monkeypatch.setattr(approximate_search, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 40)) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + ODD_VECTORS + [(2000_000, [0.0, 0.0])], "id long, v array<double>")
    found = found_by_query(approximate_search.nearest(table, "id", "v", is_query).collect())
    want = brute_search(rows, 20)
    assert set(found) == set(want)
    shared = [len({k for k, _ in found[q]} & {k for k, _ in want[q]}) / 20 for q in want]
    assert np.mean(shared) >= 0.95
    few = found_by_query(approximate_search.nearest(table.filter("id < 5"), "id", "v", is_query).collect())
    assert len(few[0]) == 4
    assert approximate_search.nearest(table.limit(0), "id", "v", is_query).collect() == []


def test_shelves_hold_small_lists_together_and_large_ones_apart():
    first, parts = approximate_search.shelve(np.array([3, 4, 5, 25, 0, 2]), 10)
    assert list(parts) == [1, 1, 1, 3, 1, 1]
    assert list(first) == [0, 0, 1, 2, 5, 5]


def test_repeated_rows_take_no_neighbours_away(spark):
    rng = np.random.default_rng(11)
    rows = [(i, rng.integers(-20, 20, 8).astype(float).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows + rows[:1] * 3 + rows[5:9] * 2, "vec_id long, embedding array<double>")
    for search in (exact_search.top_inner_products, approximate_search.nearest):
        found = search(table, "vec_id", "embedding", lambda key: F.col(key) % 20 == 0).collect()
        near = [r["key"] for r in found if r["query"] == 0]
        want = sorted((-np.dot(v, rows[0][1]), i) for i, v in rows[1:])[:20]
        assert near == [i for _, i in want] or (search is approximate_search.nearest and len(set(near)) == 20)
