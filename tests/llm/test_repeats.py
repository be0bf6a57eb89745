"""Repeated passages against a comparison of all substrings."""

import random
from collections import Counter

import pytest

from vitalstats.llm import repeats


def covered(texts, length):
    """Per text, whether each byte is part of a string that starts more than once."""
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        flags = [False] * len(t)
        for i in range(len(t) - length + 1):
            if starts[t[i:i + length]] > 1:
                flags[i:i + length] = [True] * length
        out.append(flags)
    return out


def runs(flags):
    return sum(a and not b for a, b in zip(flags, [False, *flags]))


def corpus(seed):
    """Made-up letters with shared passages, copies, periods and edits."""
    rng = random.Random(seed)
    passage = ["".join(rng.choices("abcdé", k=k)) for k in (30, 45, 90, 200)]
    texts = ["".join(rng.choice(passage) if rng.random() < 0.3 else "".join(rng.choices("abcdé", k=rng.randrange(60)))
                     for _ in range(rng.randrange(9))) for _ in range(120)]
    for _ in range(30):
        copy = list(rng.choice(texts) or "a")
        copy[rng.randrange(len(copy))] = "z"
        texts.append("".join(copy))
    return [*texts, texts[0], None, "", "a", "ab" * 60, "x" * 41, "x" * 40, "\0" * 30 + "y" + "\0" * 50, *[passage[3][:60] + str(i) * 9 for i in range(40)]]


@pytest.mark.parametrize("most", [1024, 5])
def test_removed_bytes(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SPANS", most)
    monkeypatch.setattr(repeats, "BIN_SPANS", 50)
    texts = corpus(most)
    table = spark.createDataFrame([((1 << 60) + i if i % 50 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, core int")
    found = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.cut_repeats(table, length=40).collect())
    data = [(t or "").encode() for t in texts]
    want = Counter(((1 << 60) + i if i % 50 else None, len(t), sum(f), runs(f), bytes(b for b, gone in zip(t, f) if not gone))
                   for i, (t, f) in enumerate(zip(data, covered(data, 40))))
    assert found == want


def test_long_texts_are_scanned_in_segments(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 128)
    rng = random.Random(3)
    long = "".join(rng.choices("abcd", k=1500))
    texts = [long, "q" * 77 + long[100:1200] + "r", long[1300:] + "s"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_removed"] for r in repeats.cut_repeats(table, length=40).collect()}
    assert found == {i: sum(f) for i, f in enumerate(covered([t.encode() for t in texts], 40))}


def test_maximal_repeats_with_all_occurrences():
    passages = [b"xxabcdefgh--", b"yyabcdefgh++", b"zzabcdeQ....", b"--nothing---"]
    found = {(size, tuple(sorted(zip(owner.tolist(), offset.tolist())))) for size, owner, offset in repeats.maximal_repeats(passages, [8] * 4, 5)}
    assert found == {(8, ((0, 2), (1, 2))), (5, ((0, 2), (1, 2), (2, 2)))}


def test_every_occurrence_of_a_repeat_is_found(spark):
    rng = random.Random(9)
    shared = "".join(rng.choices("abcd", k=60))
    texts = ["".join(rng.choices("abcd", k=30)) + shared[:n] + "".join(rng.choices("abcd", k=30)) for n in (60, 60, 60, 50, 50)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = repeats.find_repeats(table, length=40).collect()
    places = {}
    for r in found:
        places.setdefault(r["repeat"], set()).add((r["text_hash"], r["start"], r["size"]))
    assert all(len(p) > 1 and len({size for _, _, size in p}) == 1 for p in places.values())
    assert max(len(p) for p in places.values()) == 5


def test_no_documents(spark):
    assert repeats.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
