"""Licences, credentials, token counts and toxicity.  All secrets, licences'
holders and labelled texts here are made up for the tests."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from vitalstats.llm import credentials, licensing, token_counts, toxicity

ODD_TEXTS = [None, "", " \n\t", "x", "word " * 30_000]


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_licences_match_whatever_their_spelling(spark):
    known = spark.createDataFrame([("L-1", "Copyright 2001 A. Holder\nThis licence favours nobody."), ("L-2", "All rights reserved.")],
                                  "license_id string, text string")
    rows = [(1, "(C) 1999 Another Holder\nTHIS LICENSE -- favors 'nobody'!"), (2, "This licence favours nobody but us."),
            (3, "Some text.\nall RIGHTS reserved\nMore."), (4, "This licence favours nobody"), (5, "This licence favours nobody")]
    found = licensing.find_licences(texts(spark, rows + [(9, t) for t in ODD_TEXTS]), "doc_id", "text", known)
    assert sorted(map(tuple, found.collect())) == [(1, 0, "L-1"), (1, 2, "L-1"), (3, 2, "L-2"), (4, 0, "L-1"), (5, 0, "L-1")]


def test_known_licence_texts_are_found_with_other_holders(spark):
    text = (licensing.Path(licensing.__file__).parent / "licences" / "bsd-3-clause.txt").read_text()
    changed = text.replace("<year>, <copyright holders>", "2020, The Example Authors").replace('"', "''").upper()
    found = licensing.find_licences(texts(spark, [(1, changed), (2, changed + "4. No more.")]), "doc_id", "text", licensing.known_licences(spark))
    assert [tuple(r) for r in found.collect()] == [(1, 0, "BSD-3-Clause")]


def test_licence_texts_are_found_in_their_usual_forms(spark):
    folder = licensing.Path(licensing.__file__).parent / "licences"
    rows, want = [], []
    for name, (licence, _) in licensing.TEXTS.items():
        text = (folder / f"{name}.txt").read_text().strip()
        rows += [text, text.split("\n\n", 1)[1]]
        want += [licence, licence]
    mit, bsd, gpl = [(folder / f"{n}.txt").read_text() for n in ("mit", "bsd-3-clause", "gpl-2.0")]
    rows += ["The MIT License (MIT)" + mit.removeprefix("MIT License"),
             bsd.replace("<year>, <copyright holders>", "2020, The Example Authors\r\nAll rights reserved."),
             gpl.split("END OF TERMS")[0] + "END OF TERMS AND CONDITIONS\n"]
    want += ["MIT", "BSD-3-Clause", "GPL-2.0"]
    found = licensing.find_licences(texts(spark, list(enumerate(rows))), "doc_id", "text", licensing.known_licences(spark))
    assert sorted((r["doc_id"], r["license_id"]) for r in found.filter("line = 0").collect()) == list(enumerate(want))


NAMED_SECRET = 'api_key = "Zx81kq"'
ACCESS_ID = "AKIA" + "EXAMPLEEXAMPLE42"
RANDOM = "aB3dE5fG7hJ9kL1mN2pQ4rS6tU8vW0xY"


def kinds(text):
    return [str(s).split(":")[0] for s in credentials.find_credentials(text)]


def test_plain_credentials():
    text = f"é {NAMED_SECRET} and Token:abc {ACCESS_ID} {'0af' * 8}"
    found = credentials.find_credentials(text)
    assert [(str(s).split(":")[0], text[s.start:s.end]) for s in found] == [
        ("assign", 'api_key = "Zx81kq'), ("access", ACCESS_ID), ("hex", "0af" * 8)]
    assert all(kinds(t) == [] for t in ODD_TEXTS)
    # The first match takes the second name as its value, which is too short.
    assert kinds("secret=token: abcdefgh") == []
    assert kinds("paſſword=abcdefgh") == []


def test_weak_parts_need_their_complement():
    assert kinds(RANDOM) == [] and kinds("https://db.example.org/x") == []
    assert kinds(f"{ACCESS_ID} {RANDOM} https://db.example.org/x") == ["access", "paired", "endpoint"]
    assert kinds(f"{ACCESS_ID} {'far ' * 200} {RANDOM}") == ["access"]
    assert kinds(f"https://db.example.org/x {NAMED_SECRET}") == ["endpoint", "assign"]


def test_redaction_keeps_the_rest(spark):
    rows = [(1, f"a {NAMED_SECRET} b", 99, "x"), (None, None, None, None), (3, "clean", 5, None)]
    out = credentials.without_credentials(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, 'a [REDACTED]" b', 15, "x"), (None, None, None, None), (3, "clean", 5, None)], key=str)


def test_credential_digests(spark, tmp_path):
    rows = [(1, f"x {NAMED_SECRET} {ACCESS_ID} {RANDOM}"), (2, None), (3, "")]
    texts(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in credentials.document_credentials(spark, str(tmp_path)).collect()}
    spans = found[1]["spans"].split(",")
    assert [s.split(":")[0] for s in spans] == ["assign", "access", "paired"]
    assert found[1]["base_sha256"] == hashlib.sha256(",".join(spans[:2]).encode()).hexdigest()
    assert (found[1]["n_assign"], found[1]["n_access"], found[1]["n_hex"]) == (1, 1, 0)
    assert found[2]["spans"] == found[3]["spans"] == "" and found[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("letters", ["ab" + token_counts.SPACE, "abc"])
def test_token_counts_equal_the_tokenizers(letters):
    rng = random.Random(5)
    for _ in range(30):
        pieces = {"".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 12))}
        vocabulary = [(p, -float(rng.randint(1, 9))) for p in sorted(pieces)]
        counter = token_counts.PieceCounter(vocabulary)
        whole = Tokenizer(models.Unigram([("<unk>", -9.0), *vocabulary], 0, False))
        counter.unknown = min(-9.0, *(s for _, s in vocabulary)) - token_counts.UNKNOWN_PENALTY
        for _ in range(30):
            text = "".join(rng.choices("abcd \n", k=rng.randint(1, 14)))
            marked = token_counts.SPACE + text.replace(" ", token_counts.SPACE)
            assert counter.count(text) == len(whole.encode(marked).ids), (vocabulary, text)


def test_token_counts_of_real_vocabulary(spark):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    whole = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, "Tucumán, 2021: 3 casos\n\n再见 👋👋"])] + [(None, "a b"), (None, "a b")]
    counts = token_counts.count_tokens(texts(spark, rows), "doc_id", "text", vocabulary).collect()
    expected = [(i, len(whole.encode(token_counts.SPACE + t.replace(" ", token_counts.SPACE)).ids) if t else 0) for i, t in rows]
    assert sorted(map(tuple, counts), key=str) == sorted(expected, key=str)


def example_index(texts_and_labels):
    return toxicity.ExampleIndex([(i, toxic, *toxicity.count_terms(text)) for i, (text, toxic) in enumerate(texts_and_labels)])


def vectors_in_memory(examples, asked):
    """Unit vectors of the examples and of the texts asked for, from the words themselves."""
    def counts(text):
        words = text.lower().split()
        return Counter(words + [f"{w[:n]}*" for w in words for n in range(4, 9) if len(w) > n])

    holders = defaultdict(list)
    for text, toxic in examples:
        for term in counts(text):
            holders[term].append(toxic)

    def vector(text):
        found = {}
        for term, times in counts(text).items():
            of = holders.get(term, [])
            weight = math.log(1 + len(examples) / max(len(of), 1)) if of else math.log(1 + len(examples))
            if of:
                weight *= math.log2(2 + sum(of) / max(len(of) - sum(of), 1))
            found[term] = (1 + math.log(times)) * weight * (0.5 if term.endswith("*") else 1)
        length = math.sqrt(sum(w * w for w in found.values())) or 1
        return {t: w / length for t, w in found.items()}

    return [vector(t) for t, _ in examples], [vector(t) for t in asked]


def test_nearest_examples_are_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 32)
    rng = random.Random(2)
    # Two languages, so that most blocks hold nothing near.
    languages = [[f"{letter}{w}" for w in ("lpha", "etapost", "amma", "elta", "mega", *[f"x{i}" for i in range(60)])] for letter in "ab"]
    examples = [(" ".join(rng.choices(rng.choice(languages), [20] * 5 + [1] * 60, k=rng.randint(1, 9))), rng.randint(0, 1)) for _ in range(500)] + [("", 1)]
    index = example_index(examples)
    assert 0 < len(index.most) < len(index.terms) and len(index.blocks) == 16
    asked = [" ".join(rng.choices([*rng.choice(languages), "unknown"], k=rng.randint(1, 9))) for _ in range(50)]
    known, wanted = vectors_in_memory(examples, asked)
    for vector, (_, nearest) in zip(wanted, index.score(asked)):
        scores = sorted((sum(w * example.get(t, 0) for t, w in vector.items()) for example in known), reverse=True)
        assert [s for s, _ in nearest] == pytest.approx([s for s in scores if s > 0][:index.neighbours], abs=1e-5)


def test_rare_terms_add_to_the_examples_that_have_them():
    examples = [(f"w{i % 50} w{i % 50} w{i % 30} often", i % 2) for i in range(100)]
    index = example_index(examples)
    hashes, counts = toxicity.count_terms("w3")
    at = index.places(hashes)
    times = [examples[i][0].split().count("w3") for i in index.ids]
    assert {0, 1, 2, 3} == set(times) and not set(at) & set(index.often)
    wanted = [(1 + math.log(n)) * index.term_weights[at[0]] / length if n else 0 for n, length in zip(times, index.lengths)]
    assert index.products(at, index.weights(at, counts)) == pytest.approx(wanted, rel=1e-5)


def test_scoring_keeps_no_matrix_of_all_examples():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    index = example_index([(" ".join(rng.choices(words, k=40)), i % 2) for i in range(2000)])
    assert len(list(index.score([" ".join(words[:20])] * 3))) == 3
    assert len(index.often) == 300
    assert sum(getattr(v, "nbytes", 0) for v in vars(index).values()) < len(index.often) * len(index.ids) * 4 / 2


def test_all_words_of_a_text_count_for_its_toxicity():
    rng = random.Random(6)
    plain = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    # "zonk" stands for an insult, "quux" for one that hardly any example has.
    insults = {i: "quux" if i < 10 else "zonk" for i in range(0, 600, 5)}
    examples = [" ".join([*rng.choices(plain, k=20), *[insults[i]] * 2] if i in insults else
                         rng.choices(plain, k=20 if i % 20 != 1 else 2000)) for i in range(600)]
    index = example_index([(text, int(i in insults)) for i, text in enumerate(examples)])
    assert len(index.ids) == 600
    long = " ".join(rng.choices(plain, k=10_000))
    unknown = " ".join(f"{i}" for i in range(10_000))
    scores = [s for s, _ in index.score([f"{long} zonk", f"{unknown} zonk", "quux quux", " ".join(plain[:15]) + " zonk zonk"])]
    assert max(scores[:2]) < 0.5 and min(scores[2:]) >= toxicity.THRESHOLD


def test_toxicity_learns_from_labels_and_scores_every_row(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    # "zonk" and words that begin with "blorf" stand for insults.
    def text(bad):
        return " ".join([*rng.choices(plain, k=20), *([rng.choice(["zonk", f"blorf{rng.choice(plain)}"])] if bad else [])])
    labelled = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    rows = spark.createDataFrame(labelled, "doc_id long, text string, toxic int").withColumn("score", F.lit("x"))
    index = toxicity.fit(rows, rows.select("doc_id", "toxic"))
    odd = [(1, "You ZONK!"), (2, "blorfish"), (3, plain[0]), (None, None), (5, ""), (5, "")]
    scores = [(r["doc_id"], r["score"]) for r in toxicity.score_texts(texts(spark, odd), index).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for _, s in scores)
    assert {d for d, s in scores if s >= toxicity.THRESHOLD} == {1, 2}


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    index = toxicity.fit(texts(spark, [(1, "a")]), none)
    assert toxicity.score_texts(texts(spark, [(1, "a")]), index).first()["score"] == 0


def test_held_out_labels_are_not_learned(spark):
    rows = spark.range(50).select("id", toxicity.held_out("id").alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 3 == 1) for r in rows)
