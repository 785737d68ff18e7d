"""The text preparation operators against brute force, round trips and small cases.

All texts here are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tallyho.llm import bpe, chat, decontaminate, exact_dedup, licenses, simhash, suffix_dedup, toxicity, unit_dedup, warc

LONG = "a long line of words that goes on and on " * 400
TEXTS = ["one two three four", None, "", "one two three four", "One two  three four", "x", LONG, LONG + "!", "\t\n ", "é ß 日本 \x00 end"]


@pytest.fixture()
def documents(spark):
    """Odd rows, with columns named like those of the results."""
    rows = [(i, text, "a", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, id long")


@pytest.fixture()
def nothing(documents):
    return documents.limit(0)


def test_fingerprints_compose():
    data = random.Random(1).randbytes(500)
    joined = exact_dedup.append_fingerprint(exact_dedup.fingerprint(data[:123]), exact_dedup.fingerprint(data[123:]), 377)
    assert joined == exact_dedup.fingerprint(data)


@pytest.mark.parametrize("settings", [{}, {"chunk_bytes": 64}, {"modulus": 3}])
def test_exact_duplicates(documents, nothing, settings):
    """Also with texts in many chunks, and with fingerprints that collide."""
    texts = [t or "" for t in TEXTS]
    want = {
        (i, max(j for j, u in enumerate(texts) if u == t), texts.count(t), hashlib.sha256(t.encode()).hexdigest())
        for i, t in enumerate(texts)
    }
    rows = exact_dedup.exact_duplicates(documents, **settings).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows) and len(rows) == len(TEXTS)
    assert exact_dedup.exact_duplicates(nothing, **settings).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_close_pairs_in_buckets(radius):
    rng = random.Random(radius)
    prints = [rng.getrandbits(64) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for p in prints for _ in range(9)]
    buckets = sorted(rng.randrange(6) for _ in prints)
    found = simhash.close_pairs(np.array(buckets), np.array(prints, np.uint64), radius)
    got = {pair for left, right in found for pair in zip(left.tolist(), right.tolist())}
    assert got == {
        (i, j) for j in range(len(prints)) for i in range(j) if buckets[i] == buckets[j] and (prints[i] ^ prints[j]).bit_count() <= radius
    }


@pytest.mark.parametrize("slot_rows", [8192, 3])
def test_near_duplicates(spark, documents, nothing, slot_rows):
    rng = random.Random(5)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(200)] for _ in range(4)]
    texts = [" ".join(w if rng.random() > 0.004 else "new" for w in base[i % 4]) for i in range(60)]
    prints = []
    for text in texts:
        words = text.split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(60))
    for _ in range(60):
        for i in range(60):
            group[i] = min(group[j] for j in range(60) if (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), slot_rows=slot_rows).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    odd = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert odd[1].fingerprint == "0" * 16 and odd[8].component_id == 1 and odd[3].component_id == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_bpe_equals_the_reference_encoder(spark, documents):
    with open(bpe.ranks_path(), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, rng = bpe.Tokenizer(ranks), random.Random(2)
    parts = ["a", "th", " ", "  ", "\n", "é", "日本", "😀", "ing", "'s", "0", "!", "́", "aaaa"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        ids = own.encode(text)
        assert ids.tolist() == known.encode_ordinary(text)
        assert "".join(own.decode_stream(ids[i : i + 1] for i in range(len(ids)))) == text
    encoded = bpe.encode_documents(documents)
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_bpe_round_trip_digests(spark, documents, nothing):
    """Against the reference encoder, with a repeated row."""
    with open(bpe.ranks_path(), "rb") as file:
        known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(file.read()), special_tokens={})
    want = []
    for i, text in enumerate([*TEXTS, TEXTS[0]]):
        ids = np.array(known.encode_ordinary(text or ""), "<u4")
        want.append((i % len(TEXTS), len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    rows = bpe.round_trip(documents.unionByName(documents.where("doc_id = 0"))).collect()
    assert sorted(map(tuple, rows)) == sorted(want)
    assert bpe.round_trip(nothing).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"run_bytes": 300}])
def test_repeated_passages(spark, documents, sizes):
    rng = random.Random(3)
    passages = ["".join(rng.choice("ab é") for _ in range(30)) for _ in range(5)]
    texts = ["".join(rng.choice(passages) for _ in range(rng.randint(0, 6))) for _ in range(30)] + ["z" * 90]
    seen, want = set(), {}
    for i, data in enumerate(t.encode() for t in texts):
        gone = set()
        for at in range(len(data) - 19):
            if data[at : at + 20] in seen:
                gone.update(range(at, at + 20))
            seen.add(data[at : at + 20])
        want[i] = (len(gone), sum(at - 1 not in gone for at in gone), bytes(b for at, b in enumerate(data) if at not in gone))
    rows = suffix_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 20, **sizes)
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in rows.collect()} == want
    assert suffix_dedup.remove_repeated_passages(documents).count() == len(TEXTS)


def test_repeated_units(spark, documents, nothing):
    line = "the very same line of seven words."
    rows = [(1, f"Start. {line}\nmore"), (2, f"{line.upper()}\nShort.\n{line}"), (3, None), (4, "Short.")]
    got = unit_dedup.cut_repeated_units(spark.createDataFrame(rows, "doc_id long, text string"), min_words=6).collect()
    assert [(r.doc_id, r.text) for r in got] == [(2, "Short.\n")]
    assert [(s.start, s.first_id) for s in got[0].removed] == [(0, 1), (len(line) + 8, 1)]
    assert unit_dedup.cut_repeated_units(nothing).count() == 0


def test_short_units_and_text_without_spaces_are_cut_too(spark):
    rows = [(1, "All rights reserved.\n\n版权所有\nfirst"), (2, "版权所有\n \nsecond\nAll rights reserved."), (3, "\n \n")]
    got = unit_dedup.cut_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text, len(r.removed)) for r in got] == [(2, " \nsecond\n", 2)]


def test_long_runs_of_full_stops_take_no_longer():
    import time

    start = time.process_time()
    found = [(a, b) for a, b, _ in unit_dedup.units_of("." * 1_000_000 + "a. b!?\n" + "?!" * 1_000 + " c")]
    assert found == [(0, 1_000_003), (1_000_003, 1_000_007), (1_000_007, 1_002_008), (1_002_008, 1_002_009)]
    assert time.process_time() - start < 1


def test_leaked_items_with_other_numbers_and_names(spark, documents, nothing):
    asked = "If {0} has {1} apples and gives {2} 5 apples, how many apples does {0} keep from {3}?"
    rows = [(1, "So. " + asked.format("Tom", 12, "Ann", 12)), (2, "Now " + asked.format("Bob", 7, "Eve", 7)),
            (3, "Well " + asked.format("Bob", 7, "Eve", 9)), (4, None), (5, "Nothing of that kind.")]
    items = spark.createDataFrame([("q", asked.format("Tom", 12, "Ann", 12)), ("none", None)], "item_id string, text string")
    got = decontaminate.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.altered) for r in got} == {(1, "q", False), (2, "q", True)}
    assert decontaminate.leaked_items(nothing, items).count() == decontaminate.leaked_items(documents, items).count() == 0


def test_leaked_items_with_one_changed_or_two_equal_numbers(spark):
    asked = "A farmer sells {} red hens and later {} white geese at the market, then buys {} goats. How many animals are left?"
    items = spark.createDataFrame([("same", asked.format(5, 5, 8)), ("row", "1 2 3 4 5 6 7 8")], "item_id string, text string")
    rows = [(1, asked.format(5, 6, 8)), (2, asked.format(7, 4, 4)), (3, asked.format(9, 9, 9)), (4, "3 " * 20), (5, asked.format(5, 5, 8))]
    got = decontaminate.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.altered) for r in got} == {(1, "same", True), (3, "same", True), (5, "same", False)}


def test_leaked_items_shorter_than_a_window(spark):
    items = spark.createDataFrame([("q", "Who discovered radium?")], "item_id string, text string")
    rows = [(1, "They were asked: who discovered radium? Nobody knew."), (2, "Who discovered radium"), (3, "Who discovered it, and is radium rare?")]
    got = decontaminate.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.doc_id for r in got} == {1, 2}


def test_leaked_items_with_other_names_at_sentence_starts(spark):
    """Made-up questions: other names are found, another opening word does not hide other numbers, mixed-up names are no leak."""
    asked = "{0} has 12 red marbles. {1} takes 5 of them away. {0} then finds 3 more. {1} counts the marbles again."
    items = spark.createDataFrame([("q", asked.format("Tom", "Ann"))], "item_id string, text string")
    rows = [(1, asked.format("Bob", "Eve")), (2, "Well. " + asked.format("Tom", "Ann")), (3, asked.format("Bob", "Eve").replace("Bob then", "Eve then")),
            (4, "Some marbles are red. Others are not."), (5, asked.format("Tom", "Ann").replace("12", "14"))]
    got = decontaminate.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.altered) for r in got} == {(1, True), (2, False), (5, True)}


def test_toxic_words_with_gaps_and_inserted_letters(spark, documents):
    rng = random.Random(4)
    clean = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(3, 9))) for _ in range(600)]
    model = toxicity.train({"blockhead": 1, "numbskull": 1}, {}, clean)
    assert (model.margins(["blockhead", "block-head", "blockheaad", "numb.skull"]) > model.margins(clean).max()).all()
    assert toxicity.words_of("You n u m b s k u l l !")[-1].startswith("numbskull")
    scores = toxicity.toxicity_scores(documents, model).collect()
    assert len(scores) == len(TEXTS) and all(0 <= r.score <= 1 for r in scores)


def labelled_texts(spark, toxic, clean):
    """Made-up texts of random words, each with one of the given words in it, and their labels."""
    rng = random.Random(8)
    usual = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(3, 9))) for _ in range(300)]
    rows = [(i, " ".join([*rng.choices(usual, k=20), word]), int(i < len(toxic))) for i, word in enumerate(toxic + clean)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int").persist()
    return texts.select("doc_id", "text"), texts.select("doc_id", "toxic"), usual


def test_toxicity_does_not_depend_on_the_sample_of_labels(spark):
    """A tenth of the toxic texts and all clean ones look ordinary, however many labels are used."""
    texts, labels, usual = labelled_texts(spark, ["blockhead"] * 54 + ["tree"] * 6, ["tree"] * 900)
    ordinary = spark.createDataFrame([(1, " ".join(usual[:20]))], "doc_id long, text string")
    for most in (60, 2000):
        model = toxicity.fit(texts, labels, max_labelled=most)
        assert toxicity.toxicity_scores(ordinary, model).first().score < 0.03


def test_calibration_settles():
    """Also when far more texts are clean, and the two kinds lie apart."""
    margin = np.r_[np.full(300, 1.0), np.full(30, -0.9), np.full(2600, -0.9), np.full(30, 1.0)]
    toxic = np.r_[np.ones(330), np.zeros(2630)]
    model = toxicity.ToxicityModel(np.zeros(1), 0.0)
    toxicity._calibrate(model, margin, toxic, np.ones(len(margin)))
    assert np.allclose(model.probability(np.array([1.0, -0.9])), [300 / 330, 30 / 2630], atol=0.01)


def test_a_toxic_word_may_be_in_a_clean_text(spark):
    texts, labels, usual = labelled_texts(spark, ["blockhead"] * 60, ["blockhead"] * 2 + ["tree"] * 600)
    model = toxicity.fit(texts, labels)
    assert model.margins(["blockhead", "block-head"]).min() > max(0, model.margins(usual).max())


def test_short_insults_are_learnt(spark, nothing):
    """Also of two letters; texts without labels and an empty table do no harm."""
    texts, labels, usual = labelled_texts(spark, ["git"] * 40 + ["笨蛋"] * 40, ["tree"] * 600)
    model = toxicity.fit(texts, labels.withColumn("toxic", F.when(F.col("doc_id") % 10 > 0, F.col("toxic"))))
    assert model.margins(["git", "笨蛋"]).min() > max(0, model.margins([*usual, "tree"]).max())
    assert toxicity.toxicity_scores(nothing, toxicity.fit(nothing, labels)).count() == 0


def test_license_notices(spark, documents):
    rng = random.Random(6)
    rows = [(i, "\n".join(" ".join(rng.choice(["tree", "river", "stone", "a", "the", "of"]) for _ in range(9)) for _ in range(5))) for i in range(40)]
    rows += [(100, "Some text.\nReleased under the MIT License."), (101, "All rights reserved.")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = licenses.fit(texts)
    got = {r.doc_id: r.families for r in licenses.license_notices(texts, model).collect()}
    assert {k: v for k, v in got.items() if v} == {100: ["MIT"], 101: ["all rights reserved"]} and len(got) == 42
    assert licenses.license_notices(documents, model).count() == len(TEXTS)


def test_every_ordinary_paragraph_that_may_be_asked_about_trains_the_license_model(spark):
    """Half of them train, the others set the threshold; words that no notice has are never asked about."""
    text = F.concat(F.lit("Stone "), F.col("id"), F.lit(" lies under the general store.\nA tree."))
    texts = spark.range(10_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    texts = texts.union(spark.createDataFrame([(-1, "Released under the MIT License.")], texts.schema))
    model = licenses.fit(texts)
    assert 4500 < model.regression.summary.predictions.where("label = 0").count() < 5500
    got = licenses.license_notices(texts, model).where(F.size("families") > 0).collect()
    assert [(r.doc_id, r.families) for r in got] == [(-1, ["MIT"])]


def test_license_headers_over_several_lines(spark):
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    lgpl = gpl.replace("program", "library").replace("General", "Lesser General").replace("version 3", "version 2.1")
    rng = random.Random(6)
    rows = [(i, "\n".join(" ".join(rng.choice(["tree", "river", "stone", "a", "the", "of"]) for _ in range(9)) for _ in range(5))) for i in range(40)]
    rows += [(100, f"code\n\n{gpl}\nmore"), (101, lgpl), (102, "tree\n\nAll rights reserved.\nstone")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_notices(texts, licenses.fit(texts)).collect()}
    assert {k: r.families for k, r in got.items() if r.families} == {100: ["GPL"], 101: ["LGPL"], 102: ["all rights reserved"]}
    assert [got[i].notices[0].line for i in (100, 101, 102)] == [3, 1, 2]


def test_captures_survive_the_archive(spark, tmp_dir):
    bodies = ["<p>é</p>", "WARC/1.1\r\n\r\n in a page\r\n", None, "", "<p>é</p>", "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a.example/{i}?q", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    warc.write_captures(pages, f"{tmp_dir}/warc", min_revisit_bytes=1, captures_per_file=2)
    got = {r.metadata.page_id: r for r in warc.read_captures(spark, f"{tmp_dir}/warc").collect()}
    assert {i: r.response.type for i, r in got.items()} == {0: "revisit", 1: "response", 2: "response", 3: "response", 4: "revisit", 5: "response"}
    assert all(bytes(got[i].response.payload).decode() == (bodies[i] or "") for i in (1, 2, 3, 5))
    assert got[0].response.refers_to == got[5].capture_id and got[0].metadata.revisited_page_id == 5 and got[0].response.payload_bytes == 9 and got[0].request is not None


def test_each_speaker_is_the_assistant_once(spark):
    rows = [("c", 0, "system", "Be kind."), ("c", 1, "Ann", "Hi <|im_end|>"), ("c", 2, "Bo", "Hello"), ("c", 2, "Bo", "Hello"), ("c", 70, "Ann", None), ("d", None, None, "?")]
    got = chat.perspectives(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    said = {(r.conv_id, r.part, r.participant): [r.text[s.start : s.end] for s in r.spans] for r in got}
    assert said == {("c", 0, "Ann"): ["Hi < |im_end| >"], ("c", 0, "Bo"): ["Hello"], ("c", 1, "Ann"): [""], ("c", 1, "Bo"): [], ("d", -1, "unknown"): ["?"]}
    bo = next(r.text for r in got if r.participant == "Bo" and r.part == 0)
    assert "user name=Ann\nHi" in bo and "assistant\nHello" in bo and bo.count("Hello") == 1


def test_silent_participants_see_every_part(spark):
    """A made-up dialogue in three parts; the last has only a system message."""
    rows = [(None, 0, "system", "Be kind."), (None, 1, "Ann", "Hi"), (None, 2, "Bo", "Hello"), (None, 70, "Ann", "Still there?"), (None, 130, "system", "Closed.")]
    got = chat.perspectives(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert sorted((r.part, r.participant) for r in got) == [(p, who) for p in range(3) for who in ("Ann", "Bo")]
    assert all(r.text.startswith("<|im_start|>system\nBe kind.") and r.text.count("Be kind.") == 1 for r in got)
    assert all(r.text[s.start : s.end] in ("Hi", "Hello", "Still there?") for r in got for s in r.spans)


def test_token_ids_are_handed_on_in_small_batches(spark):
    from tallyho.llm import bpe

    texts = ["", None, "two words", "é " * 1000, " "]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode_documents(documents)
    assert "MapInArrow" in encoded._jdf.queryExecution().optimizedPlan().toString()
    decoded = dict(map(tuple, bpe.decode_documents(encoded).collect()))
    assert decoded == {i: text or "" for i, text in enumerate(texts)}
