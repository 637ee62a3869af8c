"""Text jobs on small made-up rows: each is compared with a direct computation,
an exact round trip or held-out labels, and meets nulls, empty and repeated rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arrears.llm import mixing, neardup, neighbours, privacy, quality, secrets, sharding, tokenizing, toxicity, warc
from arrears.llm.tables import new_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    rows = [(i, t, None, (sources or ["a"] * len(texts))[i], 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    docs = documents(spark, [None, ""] + [words(rng, rng.randint(5, 60)) for _ in range(600)],
                     [None, "b"] + [("a", "b", "c", None)[min(3, rng.randrange(8))] for _ in range(600)])
    mixed = mixing.mix_sources(docs.withColumn("size", F.lit("clash")))
    rows = mixed.collect()
    assert len(rows) == 602 and sorted(rows) == sorted(mixing.mix_sources(docs).select(*mixed.columns).collect())
    sources = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(s for s, _ in sources.values()))
    for source, (size, target) in sources.items():
        taken = sum(r.copies * r.size for r in rows if r.source == source)
        assert abs(taken - target) <= 30 and target <= 2 * size + 1e-6
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark, ["x"] * 500, [("a", None, "c")[i % 7 % 3] for i in range(500)])
    rows = sharding.shard_by_mixture(docs.union(docs.limit(3)), shards=24).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    sizes = [len(v) for v in by_shard.values()]
    assert len(rows) == 503 and len(sizes) == 24 and max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by_shard.values())
    share = [sum(r.source == "a" for r in v) for v in by_shard.values()]
    assert max(share) - min(share) <= 2
    assert sharding.shard_by_mixture(docs.limit(0)).count() == 0


def test_ledger_scans_each_content_once_per_rule_version(spark):
    key = "0123456789abcdef0123"  # made up for the test
    versions = spark.createDataFrame(
        [("a", f'token = "{key}"'), ("b", f'token = "{key}"'), ("a", "clean"), (None, None), ("a", "clean")], "path string, text string")
    ledger = new_folder(spark, "ledger")
    found = secrets.scan_versions(versions, ledger).collect()
    assert sorted((r.path or "", [s.kind for s in r.found]) for r in found) == [
        ("", []), ("a", []), ("a", []), ("a", ["assign", "hex"]), ("b", ["assign", "hex"])]
    before = spark.read.parquet(ledger).count()
    secrets.scan_versions(versions, ledger).collect()
    assert spark.read.parquet(ledger).count() == before
    rules = secrets.RULES | {"hex": (2, lambda text: [])}
    again = secrets.scan_versions(versions, ledger, rules).filter("path = 'b'").collect()
    assert [s.kind for s in again[0].found] == ["assign"]
    docs = documents(spark, [f"x token={key} y", None, "plain"])
    assert [r.text for r in secrets.redact_secrets(docs, ledger).orderBy("doc_id").collect()] == ["x [secret] y", None, "plain"]


def test_long_and_unusual_secrets_are_redacted(spark):
    # Keys, tokens and passwords are made up for the test.
    key = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\nMadeUp+Key\n"
           "-----END RSA PRIVATE KEY-----")
    urls = [f"https://me:{'Zq_' * 31}@example.com", f"https://{'Zq_' * 31}:x-basic@example.com", "redis://:madeup@example.com"]
    docs = documents(spark, [f"a {key} b {key} c", *urls, "http://example.com:80/a@b", "-----BEGIN PRIVATE KEY----- is how it starts",
                             "ghp_" + "aB3" * 13 + " -----BEGIN PGP PRIVATE KEY BLOCK-----\nx-y\n-----END PGP PRIVATE KEY BLOCK----- z"])
    rows = secrets.redact_secrets(docs, new_folder(spark, "ledger")).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["a [secret] b [secret] c"] + ["[secret]example.com"] * 3 + [
        "http://example.com:80/a@b", "-----BEGIN PRIVATE KEY----- is how it starts", "[secret] [secret] z"]


def test_archives_survive_start_marks_inside_pages(spark):
    inner = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up to look like a record
    html = ["<p>é</p>", inner, "x" + inner * 3, "", None, "WARC/1.1\r\n", "<p>é</p>"]
    pages = spark.createDataFrame([(i, "http://a/ b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = new_folder(spark, "archives")
    warc.write_archives(pages.coalesce(1), folder)
    got = {tuple(r) for r in warc.archived_pages(warc.read_archives(spark, folder)).collect()}
    last = {(h or ""): i for i, h in enumerate(html)}
    digest = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
    assert got == {(i, len((h or "").encode()), digest(h or ""), "response" if last[h or ""] == i else "revisit",
                    None if last[h or ""] == i else last[h or ""]) for i, h in enumerate(html)}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", "one two", "ONE two", "one two three four five"]
    for _ in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([8, 40, 150]))]
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(900)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = neardup.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [
        (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, label))]
    kept = neardup.drop_near_duplicates(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"] and kept.count() == len(set(label))


def test_near_copies_at_a_lower_threshold(spark):
    rng = random.Random(12)
    texts = []
    for n, changed in [(30, 1), (54, 1), (404, 8), (84, 1)]:  # similarity 0.68, 0.82, 0.82 and 0.88
        for _ in range(10):
            base = [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
            copy = list(base)
            for k in range(changed):
                copy[(2 * k + 1) * n // (2 * changed)] = "other"
            texts += [" ".join(base), " ".join(copy)]
    docs = documents(spark, texts)
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    share = [len(a & b) / len(a | b) for a, b in zip(shingles[::2], shingles[1::2])]
    assert neardup.drop_near_duplicates(docs, linked=60).count() == len(share)
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").orderBy("doc_id").collect()] == [
        i for i in range(len(texts)) if i % 2 == 0 or share[i // 2] < 0.8]


def test_quality_counts_and_verdict(spark):
    rng = random.Random(5)
    good = ["\n".join(words(rng, 30) + "." for _ in range(4)) for _ in range(60)]
    bad = ["\n".join(" | ".join(f"<{rng.randrange(999)}>" for _ in range(30)) for _ in range(4)) for _ in range(60)]
    docs = documents(spark, good + bad + [None, "a b c a b c\n\na b c a b c"])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    field = quality.train_line_field(docs, labels)
    rows = quality.judge_quality(docs, field).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 60 + [False] * 62
    assert (rows[-1].n_words, rows[-1].word_chars, rows[-1].n_dup_lines, rows[-1].n_repeat_words) == (12, 12, 1, 12)
    assert rows[-2].n_words == 0 and quality.train_line_field(docs.limit(0), labels) is None


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_ids_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizing.VOCABULARY)
    rng = random.Random(6)
    parts = ["aaaaaaa", "ΟΔΥΣΣΕΥΣ ", "é", "é", "\x1c", "<|endoftext|>", "'re", "12345", "漢字", "😀", "don't", "\n\t", "!!!!!"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    theirs = Tokenizer.from_file(path)
    wanted = theirs.encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = tokenizing.encode_texts(documents(spark, texts), path).orderBy("doc_id").collect()
    assert [r.ids for r in got] == [w.ids for w in wanted]
    mine = tokenizing.PairTokenizer(tokenizing.PairVocabulary(path))
    assert all(mine.decode(np.array(w.ids)) == theirs.decode(w.ids, skip_special_tokens=False) for w in wanted)


def test_disguised_insults_score_high(spark):
    rng = random.Random(7)
    calm = "the idea is to remain a loose crowd and clap downtown in rome with no media or idioms"
    texts = [f"{calm} {words(rng, 9)}" + (" idiot clown" if i % 2 else "") for i in range(200)]
    texts += ["you 1d10t", "you i d i o t", "fine words", None]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    reader = toxicity.Reader(toxicity.count_letters(docs))
    model = toxicity.train_toxicity(docs, labels, reader)
    scores = [r.score for r in toxicity.score_toxicity(docs, reader, model).orderBy("doc_id").collect()]
    assert all((s >= 0.5) == bool(i % 2) for i, s in enumerate(scores[:200]))
    assert scores[200] > 0.5 and scores[201] > 0.5 and scores[202] < 0.5 and scores[203] < 0.5


def test_insults_are_read_in_any_disguise(spark):
    # Disguised spellings are made up for the test.
    disguised = ["1 d 1 0 t", "s t u p 1 d", "idi07", "dumba$$", "such a s t u p i d!", "an a s s", "1d10t!!", "w0rthle55", "loooser", "*$tup1d*"]
    insults = ["idiot", "stupid", "idiot", "dumbass", "stupid", "ass", "idiot", "worthless", "loser", "stupid"]
    calm = "the thing is to remain a loose crowd and clap downtown in rome with no media or idioms"
    texts = [f"{calm} {words(random.Random(i), 9)}" + (f" {insults[i // 2 % 10]}" if i % 2 else "") for i in range(400)]
    docs = documents(spark, texts + disguised + ["such a thing 10 20 30", "1 2 3 4", "great!!! 5$"])
    reader = toxicity.Reader(toxicity.count_letters(docs))
    model = toxicity.train_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int"), reader)
    scores = [r.score for r in toxicity.score_toxicity(docs, reader, model).orderBy("doc_id").collect()][400:]
    assert [s > 0.5 for s in scores] == [True] * len(disguised) + [False] * 3


def test_personal_data_model_finds_what_patterns_find(spark):
    rng = random.Random(8)
    # Addresses and numbers are made up for the test.
    kinds = [lambda: f"u{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
             lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"]
    texts = [f"{words(rng, 6, 9)} {rng.choice(kinds)()} and so on" for _ in range(300)]
    model = privacy.train_character_model(documents(spark, texts[:200]))
    held_out = texts[200:]
    hits = sum({(a + at, k, b + at) for at in privacy.windows(t) for a, k, b in model.spans([t[at:at + privacy.WINDOW]])[0]}
               >= set(privacy.by_pattern(t)) for t in held_out)
    assert hits >= 80
    # Written in ways that patterns miss, most are still found; texts with other numbers get no span.
    draw = np.random.default_rng(3)
    hidden = [privacy.disguised(t, privacy.by_pattern(t), draw) for t in held_out]
    found = privacy.find_personal_data([t for t, _ in hidden], model)
    assert sum(set(want) <= set(got) for (_, want), (_, got) in zip(hidden, found)) >= 70
    plain = [f"{words(rng, 6, 9)} {rng.randrange(5000)} {words(rng, 4, 9)} at dot {rng.randrange(50)}" for _ in range(100)]
    assert sum(bool(got) for _, got in privacy.find_personal_data(plain, model)) == 0
    rows = privacy.mark_personal_data(documents(spark, [None, "", "a 1.2.3.4"]), model).orderBy("doc_id").collect()
    assert [r.base for r in rows] == ["", "", "ip:2:9"] and rows[0].found == ""
    assert privacy.train_character_model(documents(spark, ["none"])) is None


def test_disguise_is_undone():
    for kind, hidden, plain in [("email", "jo.x (at) mail dot example [dot] com", "jo.x@mail.example.com"), ("email", "jo @ a . b", "jo@a.b"),
                                ("ip", "10[.]0 . 0(.)1", "10.0.0.1"), ("phone", "1 (200) 555-0000", "1 (200) 555-0000")]:
        assert privacy.plainly(kind, hidden) == plain


def test_best_spans_do_not_overlap():
    spans = {(0, 0, 5): 5, (4, 1, 6): 3, (5, 0, 9): 4, (1, 2, 9): 8}
    assert privacy.reconcile(spans) == [(0, 0, 5), (5, 0, 9)]


def test_neighbours_recall(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(1500, 16)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    x[7] = x[8] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0 or vec_id = 8")).collect()
    answers = {}
    for r in found:
        answers.setdefault(r.query_id, {})[r.vec_id] = r.score
    hit = 0
    for q, got in answers.items():
        product = x.astype(float) @ x[q].astype(float)
        best = [i for i in np.lexsort((np.arange(1500), -product)) if i != q][:20]
        hit += len(set(best) & set(got))
        assert len(got) == 20 and all(abs(product[i] - s) < 1e-9 for i, s in got.items())
    assert hit >= 0.9 * 20 * len(answers) and len(answers) == 76 and {7, 9} <= set(answers[8])


@pytest.mark.parametrize("linked", [80, 85])
def test_crowded_versions_equal_all_pairs(spark, monkeypatch, linked):
    monkeypatch.setattr(neardup, "LEADERS", 4)
    rng = random.Random(linked)
    texts = []
    for n, copies, pool in ((150, 150, 3000), (60, 70, 6), (30, 40, 3000)):  # a small pool makes versions share their changes
        base = [f"b{n}x{i}" for i in range(n)]
        edits = [(rng.randrange(n), f"e{rng.randrange(pool)}") for _ in range(pool)]
        for _ in range(copies):
            copy = list(base)
            for at, word in rng.sample(edits, rng.randrange(min(6, pool))):
                copy[at] = word
            if rng.random() < 0.2:
                del copy[:rng.randrange(12)]
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(a & sets[j]) >= linked * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = neardup.near_duplicates(documents(spark, texts), linked).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == label and 10 < len(set(label)) < len(texts) - 50


def test_records_before_one_without_length_are_kept(spark, tmp_path):
    # Made up: five records, one whose length cannot be read, and one behind it that nothing leads to.
    record = lambda length, body: f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {length}\r\n\r\n{body}\r\n\r\n"
    (tmp_path / "a.warc").write_bytes("".join([*[record(2, f"p{i}") for i in range(5)], record("?", "lost"), record(2, "p9")]).encode())
    (tmp_path / "b.warc").write_bytes(record(3, "one").encode())
    got = warc.read_archives(spark, str(tmp_path))
    assert sorted(bytes(r.payload).decode() for r in got.collect()) == ["one", "p0", "p1", "p2", "p3", "p4"]


def test_equally_near_vectors_come_by_id(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i % 50) - 25, float(i // 50)]) for i in range(100)], "vec_id long, embedding array<double>")
    query = spark.createDataFrame([(1000, [2.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(vectors, query).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == list(range(20)) and {r.score for r in rows} == {2.0}


def test_lines_of_both_kinds_are_told_apart(spark):
    rng = random.Random(8)
    good = lambda: "\n".join(" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(99999)}word" for _ in range(25)) for _ in range(6))
    menu = lambda: "\n".join("Home | Shop | {} # Login >".format(rng.randrange(9)) for _ in range(4))
    docs = documents(spark, [good() if i % 2 else menu() for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    field = quality.train_line_field(docs, labels)
    counts, features, sizes, owner = quality.measure([menu() + "\n" + good(), good() + "\n" + menu()])
    assert field.content(features, owner).tolist() == [False] * 4 + [True] * 12 + [False] * 4
