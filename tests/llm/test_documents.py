"""Operators on documents, against brute force on small made-up texts."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldwork.llm import bpe, decontaminate, near_copies, quality, sentences, suffixes, surrogates, toxicity
from fieldwork.llm.queries import rank_file

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("n", "s", "ra", "li", "po", "do", "ge", "fu")]
SCHEMA = "doc_id long, text string, bands string, codes string"


def prose(rng: random.Random, n: int) -> str:
    """Invented sentences of ``n`` words in all."""
    return " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, a shared passage, odd cases."""
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 60)
    near = base.split()
    near[50] = "changed"
    own = [prose(rng, 80) for _ in range(12)]
    return [base, " ".join(near), base, *own, *[f"{o} {passage}" for o in own[:4]], None, "", "one two", "one two",
            "é" * 300, "a" * 5000, "the same " * 400, "." * 60]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def earlier_strings(texts: list[str | None], length: int) -> dict[int, bytes]:
    raw = [(t or "").encode() for t in texts]
    first: dict[bytes, int] = {}
    for i, b in enumerate(raw):
        for s in range(len(b) - length + 1):
            first.setdefault(b[s:s + length], i)
    kept = {}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - length + 1):
            if first[b[s:s + length]] < i:
                gone[s:s + length] = True
        kept[i] = bytes(np.frombuffer(b, np.uint8)[~gone])
    return kept


@pytest.mark.parametrize("common", [1, 2000])
def test_earlier_strings_are_removed(docs, texts, monkeypatch, common):
    monkeypatch.setattr(suffixes, "COMMON_DOCS", common)
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffixes.remove_earlier_strings(docs).collect()}
    assert got == earlier_strings(texts, 50)


def test_near_copies_share_a_class(docs, texts):
    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(docs).collect()}
    last = len(texts)
    assert got[0] == got[1] == got[2] == 0
    assert got[last - 6] == got[last - 5] == last - 6  # two short equal texts
    alone = [i for i in range(3, 15)] + [last - 8, last - 7]
    assert all(got[i] == i for i in alone)


def test_chains_in_a_crowd_around_one_original(spark):
    """Variants of a text that is itself absent: classes lie between the
    components of clearly similar and of barely similar pairs."""
    rng = random.Random(11)
    base = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(150)]
    made = []
    for i in range(150):
        words = list(rng.choice(made) if made and i % 5 == 0 else base)
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        made.append(words[:len(words) - rng.choice([0, 0, 0, 10, 25, 45])])
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in made]

    def classes(least: float) -> list[int]:
        label = list(range(len(sets)))
        for i, x in enumerate(sets):
            for j in range(i):
                if len(x & sets[j]) >= least * len(x | sets[j]) and label[i] != label[j]:
                    old, new = max(label[i], label[j]), min(label[i], label[j])
                    label = [new if v == old else v for v in label]
        return label

    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)], "doc_id long, text string")
    got = dict(near_copies.near_copy_classes(table).collect())
    sure, possible = classes(0.83), classes(0.77)
    assert len(set(sure)) > 10
    assert all(got[i] == got[sure[i]] and possible[i] == possible[got[i]] for i in got)


def test_one_row_of_each_class_stays(spark):
    rng = random.Random(12)
    a, b, c, d, e = (prose(rng, 80) for _ in range(5))
    near = " ".join([*a.split()[:-1], "changed"])
    rows = [(1, a), (1, a), (2, near), (None, b), (None, b), (3, b), (4, c), (5, c), (5, d), (6, e), (7, ""), (7, ""), (None, None), (None, None)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    got = near_copies.without_near_copies(table).collect()
    expected = [(1, a), (None, b), (4, c), (5, d), (6, e), (7, ""), (None, None), (None, None)]
    assert sorted(map(repr, ((r["doc_id"], r["text"]) for r in got))) == sorted(map(repr, expected))
    assert all(r["source"] == "x" for r in got)


def test_sampling_estimates_weighted_similarity():
    rng = np.random.default_rng(3)
    code = np.sort(rng.integers(1, 2**63, 300).astype(np.uint64))
    a, b = slice(0, 250), slice(50, 300)
    weight = rng.uniform(0.5, 3, 300).astype(np.float32)
    expected = weight[50:250].sum() / weight.sum()
    both, held = np.r_[code[a], code[b]], np.r_[weight[a], weight[b]]
    drawn = np.stack([near_copies.samples(np.array([0, 250]), both, held, k) for k in range(2000)])
    assert abs((drawn[:, 0] == drawn[:, 1]).mean() - expected) < 0.04


def test_repeated_sentence_runs_go(docs, texts):
    got = {r["doc_id"]: r for r in sentences.remove_repeated_passages(docs).collect()}
    assert got[0]["text"] == texts[0] and got[2]["text"] == ""
    assert [got[i]["n_removed"] for i in range(3, 15)] == [0] * 12
    # The first document with the shared passage keeps it and loses what it copies from document 3.
    assert got[15]["n_removed"] == 8 and texts[15][-200:] in got[15]["text"]
    assert all(got[i]["n_removed"] > 10 for i in range(16, 19))
    assert got[19]["text"] == ""


def test_long_sentences_are_passages_of_their_own(spark):
    rng = random.Random(5)
    long = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (26, 27, 40)]
    short = " ".join(rng.choice(WORDS) for _ in range(8))
    own = [" ".join(rng.choice(WORDS) for _ in range(12)) for _ in range(8)]
    rows = [f"{own[0]}. {long[0]}. {long[1]}. {own[1]}.",
            f"{own[2]}. {long[0]}. {long[1]}. {own[3]}.",
            f"{own[4]} joined. {long[2]}. {short}. {own[5]}.",
            f"{own[6]} to others. {long[2]}. {own[7]}. {short}."]
    got = {r["doc_id"]: r["text"] for r in sentences.remove_repeated_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert got == {0: rows[0], 1: f"{own[2]}. {own[3]}.", 2: rows[2], 3: f"{own[6]} to others. {own[7]}. {short}."}


def test_tokens_decode_to_the_text(docs, texts):
    spaces = "x" + " " * 5000 + "y" + "\n" * 5000
    more = docs.union(docs.limit(1).select(F.lit(99).cast("long"), F.lit(spaces), "bands", "codes"))
    ranks = rank_file()
    rows = bpe.decode_ids(bpe.encode_texts(more, ranks), ranks).select("doc_id", "text", "decoded", bpe.ids_of().alias("ids")).collect()
    whole = bpe.encoding(ranks, bpe.SPLIT_PATTERN)
    for row in rows:
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
        assert row["ids"] == whole.encode_ordinary(row["text"] or "")


def test_pieces_do_not_change_the_ids():
    whole = bpe.encoding(rank_file(), bpe.SPLIT_PATTERN)
    text = prose(random.Random(1), 3000) + "  \n\n tail's end "
    parts = [t for piece, _ in bpe.pieces(text, 50) for t in whole.encode_ordinary(piece)]
    assert parts == whole.encode_ordinary(text)


def test_contained_benchmark_items_are_found(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (15, 30, 58)]
    held = [prose(rng, 40) + " " + items[i] + " " + prose(rng, 40) for i in range(3)]
    changed = items[2].split()
    changed[0] = "other"
    rows = [(i, t, "x", None) for i, t in enumerate([*held, " ".join(changed), prose(rng, 200), None, "", "two words"])]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string")
    got = decontaminate.find_items(spark.createDataFrame(rows, SCHEMA), bench).collect()
    assert {r["doc_id"]: [f["item_id"] for f in r["benchmark_items"]] for r in got} == {0: [0], 1: [1], 2: [2], 3: [2], 4: [], 5: [], 6: [], 7: []}
    none = decontaminate.find_items(spark.createDataFrame(rows, SCHEMA), bench.limit(0)).filter(F.size("benchmark_items") > 0)
    assert none.isEmpty()


def test_surrogates_keep_form_and_identity(spark):
    # Made-up personal data and credentials.
    text = 'Write ana.b7@mail.example.com or +1 (413) 555-8810, 10.0.0.255, card 4880 7613 4811 6108, Mrs. Anna Weber; password=a1b2c3d4e5.'
    rows = [(1, text, "x", None), (2, "Again ana.b7@mail.example.com", "x", None), (3, None, "x", None), (4, "Version 2.0.", "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key", count_col="n").collect()}
    for old in ("ana.b7", "413", "8810", "10.0.0.255", "4880", "Anna", "Weber", "a1b2c3d4e5"):
        assert old not in got[1]["text"]
    assert got[1]["n"] == 6 and len(got[1]["text"].split("@")[0]) == len(text.split("@")[0])
    assert got[2]["text"].split()[1] in got[1]["text"]
    assert got[3]["text"] is None and got[4]["text"] == "Version 2.0."
    assert any(name in got[1]["text"] for name in surrogates.FEMALE_NAMES)
    phones = spark.range(3000).select(F.concat(F.lit("+1 (413) 555-"), F.lpad(F.col("id").cast("string"), 4, "0")).alias("text"))
    assert surrogates.collisions(phones, "key").isEmpty()


def test_later_mentions_and_plain_numbers_are_replaced(spark):
    # Made-up names and numbers.
    rows = [(1, "Mrs. Anna Weber came. Anna Weber said that Weber's Annals stay, and Prof. Dr. Clara Weber agreed. Dr. Who, Clara?"),
            (2, "Weber grills. Call 555-123-4567, 020 7946 0958 or 01 23 45 67 89; id 123-45-6789."),
            (3, "Pay DE89370400440532013000 or GB82 WEST 1234 5698 7654 32 NOW."),
            (4, "On 01-02-2020 12 of 1234567 people, 2020-10-11, ISBN 978-3-16-148410-0, 10 000 000.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = dict(surrogates.replace_personal_data(docs, "key").collect())
    first = got[1].split()
    assert first[1] in surrogates.FEMALE_NAMES and first[4:6] == first[1:3]
    assert "Anna " not in got[1] and "Weber" not in got[1] and "Clara" not in got[1] and "Annals stay" in got[1]
    assert got[2].startswith("Weber grills. Call ")
    for old in ("555", "4567", "7946", "0958", "45 67", "6789"):
        assert old not in got[2]
    assert got[3].startswith("Pay DE") and got[3].endswith(" NOW.") and " or GB" in got[3]
    assert "3704" not in got[3] and "WEST" not in got[3] and "5698" not in got[3]
    assert got[4] == rows[3][1]


def test_misspelled_terms_are_matched():
    automaton = toxicity.build_automaton([("worthless", False), ("bad", False), ("grub", True)])
    names = ["worthless", "worthles", "worthlless", "wortlhess", "xorthless", "worthl", "bad", "bat", "grubby", "grxbby"]
    data = np.frombuffer("".join(names).encode(), np.uint8)
    end = np.cumsum([len(n) for n in names])
    state = automaton.match(data, end - [len(n) for n in names], end)
    assert automaton.term[state].tolist() == [0, 0, 0, 0, 0, -1, 1, -1, 2, -1]
    assert automaton.edits[state][:5].tolist() == [0, 1, 1, 1, 1]


def test_classifiers_learn_from_few_labels(spark):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        text = prose(rng, 60)
        poor, toxic = i % 3 == 0, i % 4 == 0
        text = " ".join(w + "###" for w in text.split()) if poor else text
        rows.append((i, text + (" worthless grub" if toxic else ""), int(not poor), int(toxic)))
    table = spark.createDataFrame(rows, "_id long, text string, good int, toxic int")
    learn, held = table.filter("_id % 5 != 0"), table.filter("_id % 5 = 0")
    model = quality.fit_quality(learn.select("_id", "text", F.col("good").alias("label")))
    scored = quality.score_quality(held, model).collect()
    assert np.mean([(r["quality_score"] >= 0.5) == bool(r["good"]) for r in scored]) > 0.95
    rude = toxicity.fit_toxicity(learn.select("_id", "text", F.col("toxic").alias("label")))
    scored = toxicity.score_toxicity(held, rude).collect()
    assert np.mean([(r["toxicity_score"] >= 0.5) == bool(r["toxic"]) for r in scored]) > 0.95


def test_quality_model_is_fitted_outside_the_calling_process(spark):
    rng = random.Random(3)
    sample = spark.createDataFrame([(i, prose(rng, 30), i % 2) for i in range(300)], "_id long, text string, label int")
    tracemalloc.start()
    try:
        model = quality.fit_quality(sample)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.vectors.shape == (300, quality.DIMENSIONS)
    assert most < 4 * quality.TERMS**2  # products of all pairs of terms alone take this many bytes


def test_classifiers_accept_empty_input(spark):
    empty = spark.createDataFrame([], "_id long, text string, label int")
    some = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r[2] for r in quality.score_quality(some, quality.fit_quality(empty)).collect()] == [0.5, 0.5]
    assert all(r[2] < 0.5 for r in toxicity.score_toxicity(some, toxicity.fit_toxicity(empty)).collect())


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert near_copies.near_copy_classes(none).isEmpty()
    assert suffixes.remove_earlier_strings(none).isEmpty()
    assert sentences.remove_repeated_passages(none).isEmpty()


def test_kept_text_and_clashing_columns_stay_as_they_were(spark):
    text = "İstanbul Is Big. ANNA Lives There."
    docs = spark.createDataFrame([(1, text, "r", "p"), (2, text + " More.", "r", "p"), (3, "İ " * 3, "r", "p")], "doc_id long, text string, row string, pattern string")
    assert {r["doc_id"]: r["text"] for r in sentences.remove_repeated_passages(docs).collect()}[1] == text
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns and {r["row"] for r in kept.collect()} == {"r"}
    replaced = surrogates.replace_personal_data(docs, "key")
    assert replaced.columns == docs.columns and {r["pattern"] for r in replaced.collect()} == {"p"}


def test_how_benchmark_items_are_dealt_does_not_matter(spark, monkeypatch):
    rng = random.Random(12)
    shared = prose(rng, 12)
    items = [f"{shared} {prose(rng, 10)}" for _ in range(9)]
    bench = spark.createDataFrame(enumerate(items), "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join([prose(rng, 20), *t.split()[:-2], prose(rng, 20)])) for i, t in enumerate(items)], "doc_id long, text string")
    found = lambda: sorted((r["doc_id"], [tuple(f) for f in r["benchmark_items"]]) for r in decontaminate.find_items(docs, bench).collect())
    whole = found()
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 2)
    assert found() == whole


def test_short_benchmark_items_are_found_as_whole_texts_only(spark):
    bench = spark.createDataFrame([(1, "Yes."), (2, "the blue whale"), (3, "?!"), (4, "who wrote the old book")], "item_id long, text string")
    texts = ["yes", "Yes, it is", "The Blue Whale!", "we saw the blue whale there today", "blue whale", "?!", "and who wrote the old book", None, "the blue whale the blue"]
    got = decontaminate.find_items(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), bench).collect()
    assert {r["doc_id"]: [f["item_id"] for f in r["benchmark_items"]] for r in got if r["benchmark_items"]} == {0: [1], 2: [2], 6: [4]}


def test_quality_tells_texts_apart_that_differ_in_words_only():
    texts = pa.array(["brown foxes jumped", "green goats walked"])
    shapes, words = np.split(quality.term_counts(texts), [quality.SHAPE_TERMS + 3], axis=1)
    assert (shapes[0] == shapes[1]).all() and (words[0] != words[1]).any() and (words.sum(1) == 3).all()
