"""The text operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from longpanel.llm import (
    bpe_codec,
    language_id,
    license_scan,
    near_duplicates,
    nearest_neighbours,
    packing,
    quality_rules,
    token_counts,
    toxicity,
    url_filter,
)
from longpanel.llm.shared import RepeatMemo

SCHEMA = "doc_id long, text string, length string, block int, row string"
ODD = [
    (1, None, "x", 1, "r"),
    (2, "", "x", 1, "r"),
    (3, "One two, three. FOUR five!", None, 1, None),
    (3, "One two, three. FOUR five!", None, 1, None),
    (None, "  \n\t\u00a0 \u0301 it's\u2003x", "x", 2, "r"),
    (5, "word " * 9000, "x", 3, "r"),
]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null and empty texts, a repeated row, a null id, a long text and clashing column names."""
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def made_up_texts(number: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = "a b's\n\t \x1c\x85\xa0 'll 12\u00e9!?\u0301\u0130\u03a3\u4e2d.,A"
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(number)]


def test_packing_fills_sequences_without_gaps(odd_rows, no_rows, folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, packing.TOKENIZER_FILE)
    rows = packing.pack_documents(odd_rows, path).collect()
    tokenizer = Tokenizer.from_file(path)
    want = []
    for doc_id, text, *_ in ODD:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(doc_id, n, s, zlib.crc32(ids[s : s + 4096].tobytes())) for n, s in enumerate(range(0, len(ids), 4096))]
    key = lambda row: tuple(map(str, row))
    assert sorted(((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows), key=key) == sorted(want, key=key)
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 4096
    assert packing.pack_documents(no_rows, path).count() == 0


def test_words_encode_as_whole_texts_do(folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = made_up_texts(3000, 1)
    whole = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packing.token_bytes(texts, path)] == [w.ids for w in whole]


def test_evolution_needs_fewer_bins_than_best_fit():
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6] * 8)
    found = packing.evolve(lengths, 60, [], seed=1, population=8, generations=60)
    assert np.bincount(found, lengths).max() <= 60
    decreasing = np.argsort(-lengths, kind="stable").tolist()
    assert found.max() + 1 < len(packing._packed(decreasing, lengths, 60))


def test_codec_matches_the_rank_file_and_round_trips(spark, odd_rows, no_rows, folder):
    path = os.path.join(folder, bpe_codec.RANK_FILE)
    encoding, _ = token_counts._encoding(path)
    texts = made_up_texts(3000, 2)
    for text, ids in zip(texts, bpe_codec.encode_texts(texts, path), strict=True):
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert bpe_codec.decode_ids(ids, path).decode() == text
    assert sorted(len(r.ids) for r in bpe_codec.encode(odd_rows, path).collect())[:2] == [0, 0]
    assert bpe_codec.encode(no_rows, path).count() == 0


def test_section_counts_add_up_and_boundary_tokens_go_to_the_larger_part(odd_rows, no_rows, folder):
    path = os.path.join(folder, bpe_codec.RANK_FILE)
    encoding, _ = token_counts._encoding(path)
    counted = token_counts.count_tokens(odd_rows, path).groupBy("doc_id").sum("n_tokens").collect()
    for doc_id, total in counted:
        assert total == sum(len(encoding.encode_ordinary(text or "")) for i, text, *_ in ODD if i == doc_id)
    spans = np.array([0, 3, 7]), np.array([3, 7, 9])
    assert token_counts.attributed(*spans, np.array([4, 9])).tolist() == [1, 2]
    assert token_counts.attributed(*spans, np.array([5, 9])).tolist() == [2, 1]
    assert token_counts.count_tokens(no_rows, path).count() == 0


def test_languages_of_held_out_texts(spark, odd_rows, no_rows):
    english, german = "the and of that with which this", "der und die das nicht mit sich auf"
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(words.split(), k=30)), lang) for words, lang in ((english, "en"), (german, "de")) for _ in range(30)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert profiles.judge("with that and this")[0] == "en"
    assert profiles.judge("sich nicht auf die")[0] == "de"
    assert profiles.judge("12 !? \n") == ("und", 0.0)
    found = odd_rows.select(language_id.predicted(odd_rows.text, profiles).alias("f")).collect()
    assert [row.f.lang_pred for row in found][:2] == ["und", "und"]
    unlearned = language_id.learn_profiles(no_rows.withColumn("lang", no_rows.text))
    assert unlearned.judge("with that") == ("und", 0.0)


def test_texts_in_unlearned_languages_are_dropped(spark):
    rng = random.Random(8)
    words = {"en": ["the", "house", "and", "with", "water", "this"], "de": ["der", "und", "nicht", "wasser", "ein", "haus"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    # Made-up texts in scripts that no label teaches.
    rows += [(200, "\u044d\u0442\u043e \u0440\u0443\u0441\u0441\u043a\u0438\u0439 \u0442\u0435\u043a\u0441\u0442", None), (201, "\u4eca\u5929\u5929\u6c14", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == set(range(120))


def test_url_rules_by_precedence(spark):
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "action string, host string, path string")
    cases = {
        "http://a.EXAMPLE.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#t": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://example.org": ("example.org", "", None, "allow"),
        "x://b.com/de/x": ("b.com", "/de/x", "com/de/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate([*cases, None])], "page_id int, url string, rule string")
    rows = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in rows] == [*cases.values(), cases[None]]
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0


def test_licence_places_and_changed_notices(spark, odd_rows, no_rows):
    texts = [
        "CC BY, cc-by and All rights reserved.",
        "Permission is hereby granted, free of any charge, to any person obtaining copies of this "
        "software and associated documentation files (the Software), to deal in the Software without restriction",
        "general license public",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(r) for r in license_scan.scan_licenses(rows, license_scan.template_table(spark)).orderBy("doc_id").collect()]
    assert found[0][1:7] == (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved")
    assert found[1][2:7] == (0, None, None, "", "mit")
    assert found[2][2:7] == (0, None, None, "", "")
    templates = license_scan.template_table(spark)
    assert license_scan.scan_licenses(odd_rows, templates).count() == len(ODD)
    assert license_scan.scan_licenses(no_rows, templates).count() == 0


def groups_by_force(texts: dict[int, str], width: int) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {key: key for key in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_brute_force(spark, odd_rows, no_rows, monkeypatch):
    rng = random.Random(4)
    base = [str(rng.randrange(10_000)) for _ in range(60)]
    texts = {}
    for key in range(60):
        words = list(base) if key % 3 else [str(rng.randrange(10_000)) for _ in range(60)]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(60)] = "changed"
        texts[key] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = groups_by_force(texts, 5)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()} == want
    # Small blocks spread one cluster over many tasks.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()} == want
    # Crowded nodes branch again, and those close to a leader leave the tree.
    monkeypatch.setattr(near_duplicates, "NODE_MEMBERS", 5)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()} == want
    assert near_duplicates.near_duplicates(odd_rows).where("kept").count() == len(ODD)
    assert near_duplicates.near_duplicates(no_rows).count() == 0


def test_neighbours_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((600, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 24), (1040, [None] * 24), (1060, [float("nan")] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest_neighbours, "LIST_VECTORS", 100)
    found = nearest_neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=5).collect()
    assert len(found) == 30 * 5
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:5]) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 150
    assert nearest_neighbours.nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_toxic_texts_are_told_from_ordinary_ones():
    rng = random.Random(6)
    syllables = ["an", "er", "tion", "th", "re", "on", "st", "in"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    ordinary = [" ".join(word() for _ in range(60)) for _ in range(600)]
    # Made-up insults stand in for toxic words.
    toxic = [" ".join([*text.split(), rng.choice(["glompfik", "zubbelwark", "quexdrab"]), word()]) for text in ordinary[:300]]
    scorer = toxicity.train_scorer(toxic[:200], ordinary[:400])
    assert (scorer.score(toxic[200:]) >= 0.5).mean() > 0.9
    assert (scorer.score(ordinary[400:]) >= 0.5).mean() < 0.1
    assert scorer.score([""])[0] < 0.5
    assert toxicity.train_scorer([], ordinary).score(["x"])[0] == 0


def test_toxic_words_that_ordinary_texts_hold_too_and_toxic_phrases():
    rng = random.Random(9)
    everyday = ["the", "of", "and", "to", "in", "is", "was", "for", "on", "that", "with", "as", "at", "by", "from"]
    syllables = ["an", "er", "tion", "th", "re", "on", "st", "in"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(2, 4)))
    text = lambda *more: " ".join([*(rng.choice([word(), rng.choice(everyday)]) for _ in range(40)), *more])
    # Made-up insults stand in for toxic words; a few ordinary texts quote them.
    insults = ["glompfik", "zubbelwark", "quexdrab"]
    ordinary = [text(*([rng.choice(insults)] if i % 50 < 2 else [])) for i in range(1000)]
    scorer = toxicity.train_scorer([text(rng.choice(insults)) for _ in range(300)], ordinary)
    assert (scorer.score([text(rng.choice(insults)) for _ in range(100)]) >= 0.5).mean() > 0.9
    assert (scorer.score([text() for _ in range(100)]) >= 0.5).mean() < 0.1
    phrase = ["go", "back", "home"]
    ordinary = [text(*rng.sample([*phrase, "now", "then"], 5)[:3]) for _ in range(1000)]
    ordinary = [each for each in ordinary if "go back home" not in each]
    scorer = toxicity.train_scorer([text(*phrase) for _ in range(300)], ordinary)
    assert (scorer.score([text(*phrase) for _ in range(100)]) >= 0.5).mean() > 0.9
    assert (scorer.score([text("home", "go", "back") for _ in range(100)]) >= 0.5).mean() < 0.1


@pytest.mark.parametrize("number", [480, 800, 2400, 4800])
def test_rare_toxic_words_are_learned_from_few_and_many_texts(number):
    rng = random.Random(10)
    text = lambda *more: " ".join([*rng.choices(["the", "of", "and", "to", "in", "is", "was", "for"], k=12), *more])
    # Made-up insults stand in for toxic words; each is in eight texts.
    insults = ["".join(rng.choices("bcdfgklmpvxz", k=7)) for _ in range(number // 8)]
    scorer = toxicity.train_scorer([text(insults[i // 8]) for i in range(number)], [text() for _ in range(5000)])
    assert (scorer.score([text(insult) for insult in insults]) >= 0.5).mean() > 0.99
    assert (scorer.score([text() for _ in range(200)]) >= 0.5).mean() < 0.01


def test_copies_are_no_evidence_of_toxicity():
    rng = random.Random(12)
    text = lambda *more: " ".join([*("".join(rng.choices("aeiounrst", k=4)) for _ in range(30)), *more])
    # A made-up insult stands in for toxic words.
    copied = text()
    toxic = [text("glompfik") for _ in range(200)] + [f"{copied} {text('glompfik')[:20]}" for _ in range(100)]
    scorer = toxicity.train_scorer(toxic, [text() for _ in range(1000)])
    assert scorer.score([text("glompfik")])[0] >= 0.5
    assert scorer.score([copied])[0] < 0.5


def test_toxicity_is_learned_from_the_given_labels_only(spark):
    rng = random.Random(13)
    text = lambda *more: " ".join([*rng.choices(["the", "of", "and", "to", "in", "is", "was", "for"], k=12), *more])
    # Made-up insults stand in for toxic words; no label is given for texts with the second one.
    rows = [(i, text(*[["glompfik"], ["zubbelwark"], [], []][i % 4]), "x") for i in range(1200)]
    documents = spark.createDataFrame([*rows, (None, None, "x"), (1200, None, "x"), (1201, "", "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0), None) for i in range(1202) if i % 4 != 1] * 2 + [(None, 1, "x"), (3, None, "x")],
        "doc_id long, toxic int, text string",
    )
    scorer = toxicity.learn_scorer(documents, labels)
    assert [score >= 0.5 for score in scorer.score([text("glompfik"), text("zubbelwark"), text(), ""])] == [True, False, False, False]
    found = documents.select(toxicity.scored(documents.text, scorer).alias("score")).collect()
    assert len(found) == 1203 and all(0 <= row.score <= 1 for row in found)
    nothing = toxicity.learn_scorer(documents, labels.limit(0))
    assert documents.limit(0).select(toxicity.scored(documents.text, nothing)).count() == 0


def test_texts_to_learn_toxicity_from_are_drawn_in_place(spark):
    texts = spark.range(0, 400, 1, 4).select("id", F.concat(F.lit("text "), "id").alias("text"))
    marked = spark.range(200, 600).select("id", (F.col("id") % 2).alias("label"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both tables were large
    try:
        drawn = toxicity.drawn_texts(texts, marked, {0: 1.0, 1: 0.0})
        found = drawn.select("id", "text", "label", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(map(tuple, found)) == [(i, f"text {i}", 0, i // 100) for i in range(200, 400, 2)]


def test_quality_counts_match_brute_force(spark, odd_rows, no_rows):
    rng = random.Random(7)
    texts = ["".join(rng.choices(["a ", "b ", "c\n", "\n", "#", "\u00e9 ", "|\t"], k=rng.randrange(80))) for _ in range(300)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert quality_rules.measured(text)[:5] == want
    assert quality_rules.measure(odd_rows).count() == len(ODD)
    labels = spark.createDataFrame([(3, 1)], "doc_id long, quality int")
    assert quality_rules.choose_cutoffs(quality_rules.measure(no_rows), labels) == {}


def test_cutoffs_reject_few_good_texts():
    good, poor = np.zeros(201, int), np.zeros(201, int)
    good[[2, 50]] = 9995, 5
    poor[[2, 90]] = 100, 100
    assert quality_rules.certified_cutoff(good, poor, 0.005, 0.01) == 89
    # Too few labelled texts prove nothing.
    assert quality_rules.certified_cutoff(good // 100, poor, 0.005, 0.01) is None
    assert quality_rules.at_most(1, 3, 0.5) == pytest.approx(0.5)


def test_languages_are_learned_from_every_text(spark):
    # Made-up texts: the word of one text in 9,000 is in the profile, at the end.
    texts = spark.range(9000).selectExpr("if(id = 4321, 'q', 'ab') text", "'en' lang")
    profiles = language_id.learn_profiles(texts)
    assert ord("q") in profiles.grams
    assert profiles.ranks[0, np.searchsorted(profiles.grams, ord("b"))] < profiles.ranks[0, np.searchsorted(profiles.grams, ord("q"))]


def test_least_score_counts_every_held_out_text(spark, monkeypatch):
    # Made-up words; a stand-in for the scores shows how many texts are judged.
    texts = spark.range(15000).selectExpr("concat('ab ', translate(id, '0123456789', 'abcdefghij')) text", "'en' lang")
    held = texts.where("pmod(xxhash64(text), 3) = 1")
    judged = spark.sparkContext.accumulator(0)
    learned = language_id.Profiles({"en": [ord("a"), ord("b")]}, 400)

    def judge(text, profiles):
        @F.pandas_udf("lang_pred string, score double")
        def run(batch: pd.Series) -> pd.DataFrame:
            judged.add(len(batch))
            return pd.DataFrame({"lang_pred": ["en"] * len(batch), "score": [0.5] * len(batch)})

        return run(text)

    monkeypatch.setattr(language_id, "learn_profiles", lambda documents: learned)
    monkeypatch.setattr(language_id, "predicted", judge)
    assert language_id.least_score(texts) == 0.5
    assert judged.value == held.count() > 4000


def test_rare_words_are_not_remembered():
    asked = []
    memo = RepeatMemo(lambda keys: [asked.append(key) or key.upper() for key in keys])
    for word in ("a", "b", "c", "d"):
        known = memo.learn(["often", word])
        assert (known["often"], known[word]) == ("OFTEN", word.upper())
    assert asked.count("often") == 2 and set(known) == {"often", "d"}


def test_learning_toxicity_takes_little_memory():
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(400)) for _ in range(1000)]
    # Made-up words and a made-up insult.
    toxic = [text + " zorgwit" for text in texts[:500]]
    tracemalloc.start()
    toxicity.train_scorer(toxic, texts[500:])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 36 * sum(map(len, texts))
