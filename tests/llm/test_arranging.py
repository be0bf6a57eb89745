"""Packing, mixing and sharding of documents."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from vitalstats.llm import mixing, packing, sharding


def test_best_boundaries_equal_all_choices():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = np.unique(rng.integers(0, 60, 9))
        counts = rng.integers(1, 20, len(lengths))
        k = int(rng.integers(1, 5))

        def padded(ends):
            return sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))

        options = [(*inner, lengths[-1]) for r in range(k) for inner in combinations(lengths[:-1], r)]
        assert padded(packing.best_boundaries(lengths, counts, k)) == min(map(padded, options))
    assert packing.best_boundaries(np.array([]), np.array([])) == []


def test_length_steps_never_mix_far_lengths(spark):
    steps = defaultdict(list)
    for r in spark.range(5000).select("id", packing.length_step(F.col("id"), 8).alias("step")).collect():
        steps[r["step"]].append(r["id"])
    assert all(v == list(range(v[0], v[-1] + 1)) and v[-1] <= v[0] * 9 / 8 for v in steps.values())
    assert list(steps) == sorted(steps)


def test_every_document_is_packed_within_the_budget(spark):
    rows = [(i, "w " * (i % 50), "x") for i in range(300)] + [(900, None, "x"), (901, "", "x"), (902, "w " * 5000, "x"), (None, "w", "x"), (7, "w w", "x"), (7, "w w", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    out = packing.pack(docs, ["doc_id"], packing.token_estimate(), buckets=4, batch_tokens=400).collect()
    assert Counter(r["doc_id"] for r in out) == Counter(r[0] for r in rows)
    batches = defaultdict(list)
    for r in out:
        assert r["length"] <= r["padded_length"]
        batches[r["bucket"], r["batch"]].append(r)
    for rows in batches.values():
        assert sorted(r["row"] for r in rows) == list(range(len(rows)))
        assert len(rows) == 1 or len(rows) * rows[0]["padded_length"] <= 400
    full = Counter(b for b, _ in batches)
    assert all(sorted(n for b, n in batches if b == bucket) == list(range(full[bucket])) for bucket in full)
    assert packing.in_batches(docs.limit(0)).collect() == []


def shares_hold(slots, quotas, blocks):
    """No source is ever a whole block off its share of the cycles that all sources fill."""
    total, seen = sum(quotas.values()), Counter()
    common = min(blocks[s] // quotas[s] for s in quotas) * total
    for t, source in enumerate(slots[:common], 1):
        seen[source] += 1
        assert all(abs(seen[s] - t * quotas[s] / total) < 1 for s in quotas), t


def test_cycles_keep_all_sources_on_target(spark):
    quotas, blocks = {"a": 7, "b": 3, "c": 1, None: 2}, {"a": 40, "b": 40, "c": 2, None: 9}
    sources = spark.createDataFrame([(s, blocks[s], q) for s, q in quotas.items()], "source string, blocks long, quota long")
    slots = {}
    for r in mixing.cycle_schedules(sources).collect():
        for cycle in range(r["first"], min(r["last"], 60) + 1):
            slot = r["start"] + (cycle - r["first"]) * r["length"] + r["offset"]
            assert slot not in slots
            slots[slot] = r["source"]
    order = [slots[i] for i in range(sum(blocks.values()))]
    assert Counter(order) == Counter(blocks)
    shares_hold(order, quotas, blocks)


def test_mix_places_every_row_once(spark):
    rows = [(i, "x" * (i % 7), "big" if i % 3 else "small") for i in range(200)] + [(500, None, None), (501, "", "one"), (501, "", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("position", F.lit("kept"))
    out = mixing.mix(docs, "source", F.octet_length("text"), [F.col("doc_id")], block=20).collect()
    assert Counter(r["key_0"] for r in out) == Counter(r[0] for r in rows)
    by_position = defaultdict(set)
    for r in out:
        assert r["block"] == r["preceding"] // 20
        by_position[r["position"]].add((r["source"], r["block"]))
    assert all(len(v) == 1 for v in by_position.values())
    ordered = mixing.in_mixed_order(docs)
    assert ordered.columns == docs.columns
    assert Counter(map(tuple, ordered.collect())) == Counter(map(tuple, docs.collect()))
    assert mixing.in_mixed_order(docs.limit(0)).collect() == []


def test_slot_map_is_balanced_and_edited_in_place(spark):
    sizes = spark.range(200).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 37 * 10 + 5).alias("bytes"))
    weight = {r[0]: r[1] for r in sizes.collect()}

    def loads(rows):
        total = Counter()
        for slot, shard in rows.items():
            total[shard] += weight[slot]
        return total

    first = sharding.plan_map(sizes, 8)
    before = {r["virtual_slot"]: r["shard"] for r in first.collect()}
    assert set(before) == set(weight) and max(loads(before).values()) - min(loads(before).values()) <= max(weight.values())
    grown = sharding.plan_map(sizes, 9, first)
    after = {r["virtual_slot"]: r["shard"] for r in grown.collect()}
    assert {r["version"] for r in grown.collect()} == {2}
    assert max(loads(after).values()) - min(loads(after).values()) <= max(weight.values())
    assert sum(weight[s] for s in weight if before[s] != after[s]) <= 2 * sum(weight.values()) / 9
    assert sharding.plan_map(sizes.limit(0), 8).collect() == []


def test_every_document_has_a_place_in_a_shard(spark, tmp_path):
    rows = [(i, "é" * (i % 90)) for i in range(400)] + [(400, None), (401, ""), (None, "a"), (None, "a")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = sharding.document_shards(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in out) == Counter(r[0] for r in rows)
    by_shard = defaultdict(list)
    for r in out:
        by_shard[r["shard"]].append(r)
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in by_shard.values())
    bytes_ = [sum(r["size"] for r in part) for part in by_shard.values()]
    assert len(by_shard) == 16 and max(bytes_) - min(bytes_) <= math.ceil(max(r["size"] for r in out)) * 3
    assert {r["size"] for r in out if r["doc_id"] in (400, 401)} == {1}
