"""Operators that work on each document, by round trips, plain versions and held-out labels."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelab.llm import credentials, fingerprints, mixing, pages, shards, tokens, toxicity
from pricelab.sources.tables import scratch_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["a  b", " a", "a ", "a \n b\n\n  c", "don't we'll 12 3a!?", "éè \U0001f600\U0001f601 中文", "  x \x1c y  z", "<|endoftext|>", "\t", "x" * 3000]


def test_tokens_match_tiktoken_and_decode_to_the_text(documents, corpus, rank_file):
    import tiktoken

    reference = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=tokens.read_ranks(rank_file), special_tokens={})
    rows = [*corpus, *((100_000 + i, t) for i, t in enumerate(ODD)), (None, "no id")]
    encoded = tokens.encode(documents(rows), rank_file, offsets=True)
    texts = dict(rows)
    got = tokens.decode(encoded, rank_file, ["doc_id", "token_ids", "starts", "ends"]).collect()
    assert len(got) == len(rows)
    both = tokens.round_trip(documents(rows), rank_file).collect()
    assert {r.doc_id: (r.token_ids, r.decoded) for r in both} == {r.doc_id: (r.token_ids, r.decoded) for r in got}
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.token_ids == reference.encode_ordinary(text) and r.decoded == text.encode()
        for i in random.Random(1).sample(range(len(r.token_ids)), min(20, len(r.token_ids))):
            token = reference.decode_single_token_bytes(r.token_ids[i])
            assert token in text[r.starts[i] : r.ends[i]].encode()


def test_new_pieces_are_encoded_in_short_texts(rank_file, monkeypatch):
    import tokenizers

    ranks = tokens.read_ranks(rank_file)
    real = tokenizers.Tokenizer.from_str(tokens.tokenizer_json(ranks))
    sizes = np.array([len(t) for t in sorted(ranks, key=ranks.get)])
    lengths = []

    class Recorded:
        @staticmethod
        def from_str(model):
            return Recorded

        @staticmethod
        def encode_batch_fast(texts, **options):
            lengths.extend(map(len, texts))
            return real.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Recorded)
    text = " ".join(f"w{i}" for i in range(3 * tokens.JOINED_PIECES))  # made up for the test
    (ids,) = tokens._encoder("", sizes)([text])
    assert np.frombuffer(ids, np.int32).tolist() == real.encode(text, add_special_tokens=False).ids
    assert max(lengths) < len(text) / 2


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="memory is read from /proc")
def test_memory_of_a_task_is_given_back():
    """A worker that has held many small objects is small again for its next task."""
    code = """
import os, pyarrow as pa
from pricelab.llm import rows
used = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6
before = used()
held = [bytes(600 + i % 100) for i in range(200_000)]
last = held[::1000]  # scattered, so that the heap can't just be cut at its end
full = used()
del held
rows.release_memory()
print(before, full, used())
"""
    before, full, after = map(float, subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.split())
    assert full - before > 100 and after - before < (full - before) / 4


def test_shards_are_a_random_permutation_that_grows_stably(documents, corpus):
    rows = [*corpus, *((200_000 + i, "copy") for i in range(3000)), (None, "no id")]
    got = shards.shuffle(documents(rows), shards=8, bucket_rows=50).select("record.doc_id", "record.text", "shard", "slot").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(a), str(b)) for a, b in rows)
    for s in range(8):
        slots = [r.slot for r in got if r.shard == s]
        assert sorted(slots) == list(range(len(slots))) and abs(len(slots) - len(rows) / 8) < 100
    ids = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.doc_id and 200_000 <= r.doc_id < 300_000 and r.shard == 0]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.2
    moved = documents(rows).select(shards.shard_of(F.col("doc_id"), 8).alias("a"), shards.shard_of(F.col("doc_id"), 9).alias("b")).collect()
    assert all(r.a == r.b or r.b == 8 for r in moved)
    assert shards.shuffle(documents([])).count() == 0


# Made-up toxic and ordinary texts for the test: the words are invented.
def labelled_rows(n=900):
    rng = random.Random(4)
    words = ["".join(rng.choice("abdegiklmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    rude = ["grumblefuss", "snotwaddle", "blatherskite", "fopdoodle", "muckspout"]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        if i % 5 == 0:
            for _ in range(rng.randrange(2, 8)):
                text.insert(rng.randrange(len(text)), rng.choice(rude))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    return rows


def test_training_gives_memory_back(spark, documents, monkeypatch):
    done = []
    monkeypatch.setattr(toxicity, "fit", lambda labelled, weight: done.append(len(list(labelled))))
    monkeypatch.setattr(toxicity.rows, "release_memory", lambda: done.append("released"))
    toxicity.train(documents([(1, "one"), (2, "two")]), spark.createDataFrame([(1, 0), (2, 1)], "doc_id bigint, toxic int"))
    assert done == [2, "released"]


def test_toxic_texts_score_high_on_held_out_documents(spark, documents):
    rows = labelled_rows()
    labels = spark.createDataFrame([(i, y if i % 50 else None, "z") for i, _, y in rows if i % 3], "doc_id bigint, toxic int, text string")
    docs = documents([*((i, t) for i, t, _ in rows), (5000, None), (5001, ""), (5002, rows[0][1]), (None, rows[0][1])])
    got = toxicity.score(docs, toxicity.train(docs, labels), ["doc_id"]).collect()
    scores = {r.doc_id: r.score for r in got}
    right = np.mean([(scores[i] >= 0.5) == y for i, _, y in rows if i % 3 == 0])
    assert len(got) == len(rows) + 4 and right > 0.9 and all(0 <= s <= 1 for s in scores.values())
    assert scores[5000] == scores[5001] < 0.5 and scores[5002] == scores[0] == scores[None]


def test_short_toxic_words_are_enough():
    """One short word in about forty, also where copied passages bring other words that only toxic texts have.  All are made up for the test."""
    rng = random.Random(7)
    rude = ["snot", "blath", "fopd", "mucks", "grumf", "zounk", "dweez", "plonk", "skrim", "quab"]
    word = lambda: "".join(rng.choice(["th", "er", "in", "on", "an", "re", "ti", "es", "sk", "mu", "pl", "gr"]) for _ in range(rng.randrange(1, 5)))
    passages = [[word() + word() + word() for _ in range(150)] for _ in range(20)]
    rows = []
    for i in range(1800):
        text = [word() for _ in range(rng.randrange(60, 160))]
        text[::40] = [rng.choice(rude) if i % 5 == 0 else word() for _ in text[::40]]
        if i % 5 == 0 and i < 600:
            text += passages[i // 30]
        rows.append((" ".join(text), int(i % 5 == 0)))
    model = toxicity.fit(rows[:1200])
    distance = toxicity._distance(model.toxic, model.ordinary)
    hot = lambda words: toxicity._step(sum(distance(w) >= model.threshold for w in words), len(words))
    found = [(model.scores[hot(text.encode().split())] >= 0.5, y) for text, y in rows[1200:]]
    assert np.mean([x for x, y in found if y]) > 0.9 and np.mean([x for x, y in found if not y]) < 0.02


def test_long_texts_leave_room_for_the_words_of_others():
    rows = [(f"{i} " + f"long{i} " * 100_000, 0) for i in range(12)] + [(text, y) for _, text, y in labelled_rows(300)]
    common = max((w for w in rows[-1][0].split()), key=lambda w: sum(w in text.split() for text, _ in rows[12:]))
    assert f" {common} ".encode() in toxicity.fit(rows).ordinary


def test_a_model_can_be_fitted_to_few_or_no_rows():
    for rows in ([], [("a", 1)], [("a b c", 0), (None, 1), ("", 0)]):
        assert len(toxicity.fit(rows).scores) == toxicity.STEPS + 1


def test_mix_meets_its_targets(documents):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(1, 90), f"s{i % 4 if i % 3 else 0}") for i in range(4000)] + [(9000, None, "s1"), (9001, "a b", None), (9002, "", "empty")]
    got = mixing.mix(documents(rows)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    total, by = sum(r.size for r in got), {}
    for r in got:
        assert r.size == len((dict((a, b) for a, b, _ in rows)[r.doc_id] or "").split()) and 0 <= r.copies <= 2
        by.setdefault(r.source, []).append(r)
    names = sorted(by, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(r.size for r in by[s]) for s in names}
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * total, set(names)
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if full else level * weights[s] for s in full or open_}
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    for s in names:
        assert by[s][0].target == pytest.approx(target[s]) and by[s][0].source_size == sizes[s]
        assert abs(sum(r.size * r.copies for r in by[s]) - target[s]) <= max(2, 0.01 * target[s])
    again = mixing.mix(documents(rows[::-1])).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}
    assert mixing.mix(documents([])).count() == 0


def test_rates_are_tilted_by_size_and_reach_the_targets(spark, documents):
    """Against the same equations solved by halving."""
    rng = random.Random(8)
    sizes = spark.createDataFrame([(s, rng.randrange(1, 60)) for s in "abc" for _ in range(300)] + [("d", 0), (None, 5)], "source string, size bigint")
    by = {s: [r.size for r in sizes.where(F.col("source").eqNullSafe(F.lit(s))).collect()] for s in ("a", "b", "c", None)}
    share = {"a": 0.2, "b": 1.7, "c": 1.0, None: 2.0}
    wanted = spark.createDataFrame([(s, sum(by[s]), share[s] * sum(by[s])) for s in by] + [("d", 0, 0.0)], "source string, source_size bigint, target double")
    found = mixing.balance(sizes, wanted, scratch_path(spark, "test"))
    rows = sizes.join(found.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).withColumn("rate", mixing.rate(2)).collect()
    for s in by:
        mean = sum(by[s]) / len(by[s])
        low, high = -700.0, 700.0
        for _ in range(200):
            m = (low + high) / 2
            given = sum(w * min(2.0, np.exp(min(m * w / mean, 700))) for w in by[s])
            low, high = (m, high) if given < share[s] * sum(by[s]) else (low, m)
        got = {r.size: r.rate for r in rows if r.source == s}
        assert got == {w: pytest.approx(min(2.0, np.exp(min(m * w / mean, 700))), rel=1e-3) for w in by[s]}
    assert [r.rate for r in rows if r.source == "d"] == [0.0]


def test_fingerprints_estimate_similarity_and_containment():
    rng = random.Random(8)
    words = [str(rng.randrange(10**6)) for _ in range(30_000)]
    whole, part, other = (fingerprints.sketch(" ".join(w)) for w in (words, words[:3000], words[::-1]))
    assert fingerprints.containment(part, whole) == 1 and abs(fingerprints.similarity(part, whole) - 0.1) < 0.03
    assert fingerprints.similarity(whole, other) < 0.01
    assert (fingerprints.merge(part, whole) == whole).all()
    assert (fingerprints.from_text(fingerprints.to_text(part)) == part).all()
    assert fingerprints.similarity(fingerprints.sketch(None), fingerprints.sketch(" ")) == 1 and fingerprints.similarity(fingerprints.sketch("a"), fingerprints.sketch("b")) == 0


def test_beginnings_are_contained_in_their_documents_or_unknown():
    rng = random.Random(3)
    found = []
    for _ in range(400):
        words = [str(rng.randrange(10**6)) for _ in range(400)]
        found.append(fingerprints.containment(fingerprints.sketch(" ".join(words[:24])), fingerprints.sketch(" ".join(words))))
    assert set(found) == {1.0, None} and found.count(None) < 10
    assert fingerprints.containment(fingerprints.sketch(None), fingerprints.sketch("a")) == 1


def test_each_document_is_compared_with_the_next(documents, corpus):
    import hashlib

    got = {r.doc_id: r for r in fingerprints.edited_pairs(documents([*corpus, (None, "left out")])).collect()}
    rows = sorted((i, t or "") for i, t in corpus)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        sketches = [fingerprints.sketch(t) for t in (text, edited, after)]
        assert got[i].fingerprint == fingerprints.to_text(sketches[0]) and got[i].edited_fingerprint == fingerprints.to_text(sketches[1])
        assert got[i].near_edited == fingerprints.similarity(*sketches[:2]) and got[i].near_next == fingerprints.similarity(sketches[0], sketches[2])
    assert fingerprints.edited_pairs(documents([(3, "only one here now")])).first().near_next == 1
    assert fingerprints.edited_pairs(documents([])).count() == 0


# The credentials below are made up for the test.
def test_fixed_and_learnt_secrets_are_found(documents):
    rng = random.Random(9)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"word {key()} and PassWord: '{code(18)}' then") for i in range(60)]
    rows += [(100, None), (101, ""), (102, f"é token=short token = {code(40)} x"), (103, f"{code(30)} y"), (104, f"id {code(20)}, hottentottententententoonstelling2 plain"), (105, "api_key=abcdef AKIA1 " + "f" * 23)]
    docs = documents(rows)
    automata = credentials.learn(credentials.labelled_credentials(docs))
    assert len(automata) == 2
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.found] for r in credentials.find(docs, automata).collect()}
    text = dict(rows)
    assert [k for _, k, _ in got[5]] == ["access", "assign"] and text[5][got[5][0][0] : got[5][0][2]].startswith("AKIA")
    assert got[100] == got[101] == []
    assert got[102] == [(2, "assign", 13), (14, "assign", 62), (22, "hex", 62)] or got[102][-1][1] == "hex"
    assert got[103] == [(0, "hex", 30)] and got[104] == [(3, "learnt", 23)] and [k for _, k, _ in got[105]] == ["assign"]
    clean = {r.doc_id: r.text for r in credentials.redact(docs, automata).collect()}
    assert clean[103] == "[secret] y" and clean[100] is None and clean[5].count("[secret]") == 2 and set(clean) == set(text)


def test_rare_kinds_of_secrets_are_learnt_beside_frequent_ones(documents):
    """The credentials are made up for the test."""
    rng = random.Random(2)
    value = lambda n: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ234567") for _ in range(n))
    rows = [(i, f"token={value(12)} " + (f"AKIA{value(16)}" if i % 20 == 0 else "")) for i in range(600)]
    sample = credentials.labelled_credentials(documents(rows), most=40)
    assert {kind: len(values) for kind, values in sample.items()} == {"assign": 40, "access": 30}
    assert len(credentials.learn(sample)) == 2


def test_secrets_without_digits_and_short_ones_are_scored(documents):
    """The credentials are made up for the test.  Ordinary words stay, in capitals and of hexadecimal letters too."""
    rng = random.Random(3)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    prose = "the international decade of defaced facades began when an internationalization committee acceded to demands"
    rows = [(i, f"{prose} AKIA{pick(capitals + '234567', 16)} {pick('0123456789abcdef', 32)} {prose}") for i in range(200)]
    hidden = {1000 + i: "AKIB" + pick(capitals, 16) for i in range(20)} | {2000 + i: pick("0123456789", 7) + pick("abcdef", 7) for i in range(20)}
    rows += [(i, f"see {token} here") for i, token in hidden.items()]
    rows += [(3000, f"{prose} {prose.upper()} 2024-03-05 555123456 effaced"), (3001, "INTERNATIONALIZATION")]
    docs = documents(rows)
    found = credentials.find(docs, credentials.learn(credentials.labelled_credentials(docs))).collect()
    learnt = {r.doc_id: [(s.start, s.end) for s in r.found if s.kind == "learnt"] for r in found}
    assert all(not learnt[i] for i in (*range(200), 3000, 3001))
    assert sum(learnt[i] == [(4, 4 + len(token))] for i, token in hidden.items()) >= 36


def test_automata_tell_formats_apart():
    rng = random.Random(1)
    phone = ["%03d-%04d" % (rng.randrange(1000), rng.randrange(10_000)) for _ in range(200)]
    automaton = credentials.Automaton(phone).merged()
    assert automaton.bits("555-1234") < 4 < 10 < automaton.bits("five-1234")


def test_main_text_of_pages(spark):
    story = "<p>The old mill by the river &amp; its wheel\n  were sold twice before anyone thought of repairing the roof.</p>"
    html = f"""<html><head><title>No</title><style>p{{}}</style></head><body><nav><a href=1>Home</a><a href=2>All</a></nav><div class="ad">Buy this now and save a lot of money today.</div>
    <article><h1>The <b>mill</b></h1>{story}<p>It turned.<script>var x = "<p>no</p>";</script><aside>More mills</aside><p>And it still <a href=3>does</a>.</article>
    <section id="comments"><p>I liked this story about the mill very much, thank you for writing it.</p></section><footer>&copy; us</footer>"""
    rows = [(1, html, 5), (2, None, 5), (3, "", 5), (4, "<<>&lt;", 5), (5, html[: html.index("turned")], 5), (None, html, None)]
    got = pages.extract(spark.createDataFrame(rows, "page_id bigint, html string, text int"), ["page_id"]).collect()
    text = {r.page_id: r.text for r in got}
    want = "The mill\nThe old mill by the river & its wheel were sold twice before anyone thought of repairing the roof.\nIt turned.\nAnd it still does."
    assert text[1] == text[None] == want and text[2] == text[3] == "" and text[5] == want[: want.index(" turned")]
    assert len(got) == len(rows)


def test_articles_of_pages_with_an_open_head_or_a_marked_wrapper():
    tree = pages.train(pages.labelled_table())
    story = "The old mill by the river and its wheel were sold twice before anyone thought of repairing the roof."
    article = f"<article><p>{story}</p></article>"
    comments = '<div id="comments"><article><p>I liked this story about the mill very much, thank you for writing it.</p></article></div>'
    for html in (
        f"<html><head><title>No</title><body>{article}</body></html>", f"<head><meta charset=utf-8><title>No</title>{article}",
        f'<body><div class="layout has-sidebar">{article}{comments}</div>', f'<form id="page"><main><p>{story}</p></main></form>',
        f'<div class="with-header"><main>{article}<aside><p>More mills and rivers for you to read about today.</p></aside></main></div>',
    ):
        assert pages.main_text(html, tree) == story, html


LONG = "The old mill by the river and its wheel were sold twice before anyone thought of repairing the roof."


@pytest.mark.parametrize("html", [
    f'<article><h1><a href="1">The mill</a></h1><p>{LONG}</p></article>',
    f'<article><p><a href="1">The mill</a></p><p>{LONG}</p><p>It turns.</p></article>',
    f'<article><p>{LONG}</p><p>Yes.</p><p><a href="1">The mill</a></p><p>{LONG}</p></article>',
    f'<main><div class="share-price">Twelve crowns a share.</div><div class="notice-text"><p>{LONG}</p></div></main>',
    f'<article><p>One.</p><p><a href="1">Two</a> <a href="2">three</a></p><p>Four.</p></article>',
])
def test_all_text_of_an_article_is_kept(html):
    want = "\n".join(re.sub("<[^>]*>", "", block) for block in re.findall(r"<(?:p|h1|div[^>]*price[^>]*)>(.*?)</(?:p|h1|div)>", html))
    around = f'<nav><a href="1">Home</a></nav><div class="ad">Buy now.</div>{html}<div class="site-footer"><p>{LONG}</p></div>'
    assert pages.main_text(around, pages.train(pages.labelled_table())) == want


def test_articles_of_any_make_up_are_kept_whole():
    rng, tree = random.Random(12), pages.train(pages.labelled_table())
    for _ in range(500):
        blocks = [(rng.choice(["Yes.", "The mill turns.", LONG, f"{LONG} {LONG}"]), rng.random() < 0.4) for _ in range(rng.randrange(1, 7))]
        inner = "".join(f"<p><a>{text}</a></p>" if linked else f"<p>{text}</p>" for text, linked in blocks)
        html = f"<div><a>Start</a></div><{(tag := rng.choice(['article', 'main']))}>{inner}</{tag}><footer>{LONG}</footer>"
        assert pages.main_text(html, tree) == "\n".join(text for text, _ in blocks), html


def test_text_between_a_linked_and_a_short_line_is_kept():
    html = f'<body><div><a href="1">Start</a></div><div><p>{LONG}</p><p>It turns.</p></div></body>'
    assert pages.main_text(html, pages.train(pages.labelled_table())) == f"{LONG}\nIt turns."


def test_many_unclosed_elements_take_linear_time():
    seconds = []
    for n in (3_000, 24_000):
        start = time.process_time()
        assert len(pages.Blocks("<div>text</i></span>" * n).blocks) == n
        seconds.append(time.process_time() - start)
    assert seconds[1] < 24 * seconds[0] + 0.5
