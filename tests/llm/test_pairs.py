"""Operators that compare documents, against plain comparisons of all of them."""

from __future__ import annotations

import re
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pricelab.llm import components, jaccard, membership, substrings, vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_components(nodes, links):
    top = {n: n for n in nodes}

    def root(x):
        while top[x] != x:
            x = top[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        top[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(0, i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == plain_components({n for link in links for n in link}, links)


def test_components_of_nothing(spark):
    assert components.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_a_round_of_components_has_few_tasks(spark):
    """Spark's driver keeps account of every task, so a step takes no more shuffles than it needs."""
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    context = spark.sparkContext
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        context.setJobGroup("components", "")
        components.components(spark.createDataFrame([(0, i) for i in range(1, 200)], "a bigint, b bigint"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    # A star is right from the start: its links are written, and one round changes nothing.
    assert 0 < sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info) <= 180


def plain_removal(rows, size=13):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][p : p + size]), i)
    kept = {}
    for i, w in words.items():
        gone = {q for p in range(len(w) - size + 1) if first[tuple(w[p : p + size])] < i for q in range(p, p + size)}
        kept[i] = (len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone))
    return kept


def test_repeated_passages_go_and_first_ones_stay(documents, corpus):
    got = substrings.remove_repeats(documents([*corpus, (None, "left out")]), parts=5).collect()
    assert len(got) == len(corpus)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == plain_removal(corpus)
    for r in got:
        covered = {i for f in r.factors for i in range(f.start, f.start + f.length)}
        assert len(covered) == r.n_removed and all(f.length >= 13 and f.block <= r.doc_id >> 10 for f in r.factors)


def shingle_set(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def plain_groups(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    groups = plain_components(sets, links)
    return {i: (len(sets[i]), groups[i]) for i in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 100)])
@pytest.mark.parametrize("block", [4, 96])
def test_similar_documents_are_grouped(documents, corpus, monkeypatch, size, percent, block):
    """Small blocks make regions with pivots and visitors of the same rows."""
    monkeypatch.setattr(jaccard, "BLOCK", block)
    got = jaccard.join(documents([*corpus, (None, "left out")]), size, percent, parts=5).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(corpus, size, percent)
    assert len(got) == len(corpus)


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("share", [0, 0.3, 0.7, 0.95, 1])
def test_linked_sets_agree_in_a_class(percent, share):
    """Also where most or all shingles are common ones, which signatures avoid."""
    rng = np.random.default_rng(3)
    first, differ = jaccard.size_bands(percent)
    common = rng.random(1 << jaccard.BUCKET_BITS) < share
    found = lambda x: jaccard.signatures(np.sort(x), first, differ, common)
    for n in [*range(4, 60), 300, 2000]:
        a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        b = a[rng.permutation(len(a))[len(a) * (100 - percent) // 100 :]]
        c = np.concatenate([b, rng.integers(0, 1 << 63, 100 * len(b) // percent - len(b), dtype=np.uint64)])
        for x, y in ((a, b), (b, c)):
            assert len(x) == len(y) or np.intersect1d(found(x), found(y)).size


def test_very_large_sets_link_at_exactly_the_least_similarity():
    """100 * 630,018 = 90 * 700,020: single precision can't tell it from less."""
    union, shared = 700_020, 630_018
    values = np.arange(union + 1, dtype=np.uint64)
    sets = [values[:union], values[:shared], values[: shared - 1]]
    table = pa.table({"doc_id": pa.array([1, 2, 3]), "home": [True] * 3, "shingles": [s.tobytes() for s in sets]})
    got = jaccard._linked(90)((), table.take([0, 1])), jaccard._linked(90)((), table.take([0, 2]))
    assert [len(t) for t in got] == [1, 0]


def test_ties_grow_with_the_documents(documents):
    """Made-up near copies of one text: the ties of ten times as many are about ten times as many."""
    rng = np.random.default_rng(7)
    base = [f"w{i}" for i in range(300)]

    def ties(n):
        rows = []
        for i in range(n):
            words = list(base)
            for at in rng.integers(0, 300, 3):
                words[at] = f"x{i}"
            rows.append((i, " ".join(words)))
        docs = documents(rows)
        common = docs.sparkSession.sparkContext.broadcast(np.packbits(jaccard.common_shingles(docs, 3)))
        return jaccard.likely_links(docs, 3, 90, 16, common).count()

    assert ties(1000) <= 15 * ties(100)


def test_passages_of_many_documents_are_common(documents):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(i, f"{passage} " + " ".join(f"w{i}x{j}" for j in range(20))) for i in range(60)]
    common = jaccard.common_shingles(documents([*rows, (99, None), (100, "")]), 5)
    share = lambda text: common[jaccard._bucket(jaccard.shingles(text, 5))].mean()
    assert share(passage) == 1 and share(" ".join(f"w3x{j}" for j in range(20))) == 0


def test_repeated_rows_stay_as_many(documents):
    got = jaccard.join(documents([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (3, "x")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 3)]


def test_no_documents(documents):
    assert substrings.remove_repeats(documents([])).count() == 0
    assert jaccard.join(documents([])).count() == 0


def test_near_vectors_are_grouped(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 24))
    points = [*rng.normal(size=(500, 24)), *(c + 0.05 * rng.normal(size=24) for c in centres for _ in range(6)), *(centres[0] + 0.01 * rng.normal(size=(250, 24))), *[centres[1]] * 80]
    points = np.array(points, np.float32)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None, *[1.0] * 23], [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(10_000 + i, p, "y") for i, p in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n string")
    got = {r.vec_id: r for r in vectors.near_groups(frame, 0.9, shards=3).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    degrees = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(points))])
    assert len(got) == len(rows) and (found <= degrees).all() and found.sum() >= 0.95 * degrees.sum()
    true = plain_components(range(len(points)), zip(*np.nonzero(near)))
    assert np.mean([got[i].component_id == true[i] for i in true]) > 0.98
    assert [got[10_000 + i].n_links for i in range(8)] == [0] * 6 + [1, 1] and got[10_007].component_id == 10_006
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert vectors.near_groups(frame.limit(0)).count() == 0


@pytest.mark.parametrize("same", [False, True])
def test_rare_links_are_found_where_the_graph_does_not_lead_to_them(same):
    rng = np.random.default_rng(5)
    unit = lambda x: (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    rows = unit(rng.normal(size=(3000, 48)))
    rows[[700, 1501, 2203]] = unit(rows[[100, 901, 1803]] + 0.01 * rng.normal(size=(3, 48)))
    queries = rows if same else unit(rng.normal(size=(3000, 48)))
    if not same:
        queries[[5, 1007, 2009]] = rows[[100, 901, 1803]]
    graph = np.full((3000, 32), -1)
    q, v = vectors.links([graph[:50], graph], rows, queries, 0.9, *[True] * same)
    got = {(a, b) for a, b in zip(q.tolist(), v.tolist()) if not same or a < b}
    assert got == ({(100, 700), (901, 1501), (1803, 2203)} if same else {(a, b) for a, *bs in ((5, 100, 700), (1007, 901, 1501), (2009, 1803, 2203)) for b in bs})


def test_only_rows_that_may_be_named_need_a_join(spark):
    wide = spark.range(20_000).selectExpr("if(id % 1000 = 999, null, id) doc_id", "repeat('x', 50) text")
    ids = spark.createDataFrame([(i,) for i in (3, 4, 4, 77, 19_998, 50_000, None)], "doc_id bigint")
    likely, others = membership.split(wide, ids, "doc_id")
    found = [r.doc_id for r in likely.collect()]
    assert likely.columns == others.columns == ["doc_id", "text"]
    assert {3, 4, 77, 19_998} <= set(found) and len(found) < 20 and others.count() == 20_000 - len(found)
    assert membership.split(wide, ids.limit(0), "doc_id")[1].count() == 20_000


def test_signatures_are_gathered_for_few_documents_at_once(monkeypatch):
    class Docs:
        """Keeps the function that would run in tasks."""

        def mapInArrow(self, function, schema):
            self.collect = function
            return self

        select = groupBy = applyInArrow = lambda self, *_: self

    docs, sizes, stars = Docs(), [], jaccard._stars
    jaccard.likely_links(docs, 3, 90, 4, SimpleNamespace(value=np.zeros(1 << (jaccard.BUCKET_BITS - 3), np.uint8)))
    monkeypatch.setattr(jaccard, "_stars", lambda signature, owner: sizes.append(len(np.unique(owner))) or stars(signature, owner))
    texts = pa.array([" ".join(f"{i}-{k}" for k in range(40)) for i in range(4000)])  # made up for the test
    assert list(docs.collect(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])))
    assert sum(sizes) == 4000 and max(sizes) <= 1024
