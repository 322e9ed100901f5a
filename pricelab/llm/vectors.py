"""Groups of near-equal vectors by navigable small-world graphs.

The distinct vectors are dealt into shards.  Each shard gets a hierarchical
graph that leads from any vector to its neighbours; then the vectors of every
shard are searched for in the graph of every other and their own.  A search
keeps a beam of the best vectors met.  A beam that is full of links is widened
for its query alone; all are widened until an audit finds nearly all links.  The
audit has two samples of fixed size: queries that are compared with every vector
of the shard, and, as these may have no links, vectors of the shard that are
moved away until they only just link with where they were.  Should a graph
fail the audit at any width, all vectors are compared.  What is found is verified
by cosine in double precision.

* Vectors that are null, zero, or hold null or non-finite numbers link with
  nothing and are their own component.  Others link within their length.
* Equal vectors are searched for once, and link with each other.
* Rows without a ``vec_id`` can't be named in a component and are left out.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.components import components
from pricelab.sources.tables import scratch_path

#: Neighbours of a vector in a graph, and one in how many vectors is also in the layer above.
NEIGHBOURS, LAYER_STEP = 16, 16
#: First width of a beam, size of each sample of an audit, and the mean share of their links to be found.
BEAM, AUDIT, RECALL = 32, 512, 0.98
#: Fewest shards, and most vectors in one.
SHARDS, SHARD_VECTORS = 8, 200_000


def search(graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search for all queries side by side: (vectors, similarities), best first, -1 where there are fewer."""
    n, q = len(vectors), len(queries)
    seen = np.zeros((q, n), bool)
    found = np.full((q, beam), -1)
    score = np.full((q, beam), -2.0, np.float32)
    opened = np.ones((q, beam), bool)
    width = min(entries.shape[1], beam)
    found[:, :width] = entries[:, :width]
    rows = np.arange(q)
    valid = found[:, :width] >= 0
    score[:, :width] = np.where(valid, np.einsum("qkd,qd->qk", vectors[found[:, :width]], queries), -2)
    opened[:, :width] = ~valid
    seen[np.repeat(rows, width)[valid.ravel()], found[:, :width][valid]] = True
    active = rows
    while len(active):
        waiting = np.where(opened[active], -3, score[active])
        best = np.argpartition(-waiting, min(3, beam - 1), 1)[:, :4]
        usable = np.take_along_axis(waiting, best, 1) > -2
        going = usable.any(1)
        active, best, usable = active[going], best[going], usable[going]
        if not len(active):
            break
        opened[active[:, None], best] = True
        near = np.where(usable[:, :, None], graph[found[active[:, None], best]], -1).reshape(len(active), -1)
        near.sort(1)
        fresh = (near >= 0) & ~seen[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        a, b = np.nonzero(fresh)
        seen[active[a], near[a, b]] = True
        likeness = np.full(near.shape, -2.0, np.float32)
        likeness[a, b] = np.einsum("kd,kd->k", vectors[near[a, b]], queries[active[a]])
        ids = np.concatenate([found[active], np.where(fresh, near, -1)], 1)
        scores = np.concatenate([score[active], likeness], 1)
        done = np.concatenate([opened[active], ~fresh], 1)
        keep = np.argpartition(-scores, beam - 1, 1)[:, :beam]
        found[active], score[active], opened[active] = (np.take_along_axis(x, keep, 1) for x in (ids, scores, done))
    order = np.argsort(-score, 1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)


def _choose(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Neighbours in different directions first (each nearer to its vector
    than to those chosen before), then the nearest of the others."""
    lacking = ((0, 0), (0, max(0, most - near.shape[1])))
    near = np.pad(near[:, : 2 * most], lacking, constant_values=-1)
    score = np.pad(score[:, : 2 * most], lacking, constant_values=-2)
    points = vectors[near]
    between = np.einsum("qkd,qjd->qkj", points, points)
    valid = (near >= 0) & (near != own[:, None])
    chosen = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        crowded = (chosen[:, :k] & (between[:, k, :k] >= score[:, k, None])).any(1)
        chosen[:, k] = valid[:, k] & ~crowded & (chosen.sum(1) < most // 2)
    rank = np.argsort(np.where(valid, np.where(chosen, 0, 1), 2), 1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(near, rank, 1), -1)


def build(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top: (its vectors, the neighbours of each).

    A layer holds the first vectors, each ``LAYER_STEP`` times more than the
    one above.  Vectors are added in growing batches: each finds its neighbours
    in the graph so far and in its batch, and becomes a neighbour of theirs.
    """
    n, sizes = len(vectors), []
    while not sizes or sizes[-1] > 4 * LAYER_STEP:
        sizes.append(n if not sizes else sizes[-1] // LAYER_STEP)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        graph = np.full((size, 2 * NEIGHBOURS), -1, np.int64)
        at = 0
        while at < size:
            batch = np.arange(at, min(size, max(256, 2 * at), at + 1024))
            queries = vectors[batch]
            inner = queries @ queries.T
            take = min(len(batch), 2 * NEIGHBOURS)
            near = np.argpartition(-inner, take - 1, 1)[:, :take]
            score = np.take_along_axis(inner, near, 1)
            near = near + at
            if at:
                found, likeness = search(graph[:at], vectors[:at], queries, descend(layers, vectors, queries, at), BEAM)
                near, score = np.concatenate([near, found], 1), np.concatenate([score, likeness], 1)
            order = np.argsort(-score, 1, kind="stable")
            near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
            graph[batch, :NEIGHBOURS] = _choose(vectors, batch, near, score, NEIGHBOURS)
            _tie_back(graph, vectors, batch)
            at = int(batch[-1]) + 1
        layers.append(graph)
    return layers


def _tie_back(graph: np.ndarray, vectors: np.ndarray, batch: np.ndarray) -> None:
    """Make the batch neighbours of its neighbours; where there are too many, choose anew."""
    source, target = np.repeat(batch, NEIGHBOURS), graph[batch, :NEIGHBOURS].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    starts = np.flatnonzero(np.diff(target, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(target))):
        node = int(target[start])
        old = graph[node][graph[node] >= 0]
        near = np.concatenate([old, np.setdiff1d(source[start:end], old)])
        if len(near) > graph.shape[1]:
            score = vectors[near] @ vectors[node]
            best = np.argsort(-score, kind="stable")[: 4 * NEIGHBOURS]
            near = _choose(vectors, np.array([node]), near[best][None], score[best][None], 2 * NEIGHBOURS)[0]
        graph[node] = -1
        graph[node, : len(near)] = near


def descend(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, upto: int) -> np.ndarray:
    """Where searches of the layer below ``layers`` begin, among its first ``upto`` vectors."""
    entries = np.zeros((len(queries), 1), np.int64)
    for graph in layers:
        entries = search(graph, vectors[: len(graph)], queries, entries, 8)[0]
    return np.where(entries < upto, entries, -1) if (entries[:, 0] < upto).all() else np.zeros((len(queries), 1), np.int64)


def _moved(vectors: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """Unit vectors in random directions from ``vectors``, with a cosine of just over ``least`` to them."""
    away = rng.normal(size=vectors.shape)
    away -= np.einsum("kd,kd->k", away, vectors)[:, None] * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    near = least + (1 - least) / 50
    return (near * vectors + np.sqrt(1 - near * near) * away).astype(np.float32)


def _compared(vectors: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs with a similarity of ``least`` or more, by comparing block by block."""
    pairs = [np.nonzero(queries[i : i + AUDIT] @ vectors.T >= least) for i in range(0, len(queries), AUDIT)]
    return np.concatenate([q + i * AUDIT for i, (q, _) in enumerate(pairs)]), np.concatenate([v for _, v in pairs])


def links(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, least: float, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a similarity of ``least`` or more, nearly all that there are.

    ``same`` says that the queries are the vectors; a vector's pair with itself may then be missing.
    """
    least = least - 1e-5  # single precision; the caller verifies
    batch, beam = max(16, min(512, 64_000_000 // len(vectors))), BEAM

    def run(queries: np.ndarray, entry: np.ndarray, which: np.ndarray, beam: int):
        pairs = []
        for i in range(0, len(which), batch):
            part = which[i : i + batch]
            found, score = search(layers[-1], vectors, queries[part], entry[part], min(beam, len(vectors)))
            full = score[:, -1] >= least
            if beam < len(vectors) and full.any():
                pairs += run(queries, entry, part[full], 4 * beam)
                found, score, part = found[~full], score[~full], part[~full]
            a, b = np.nonzero(score >= least)
            pairs.append((part[a], found[a, b]))
        return pairs

    def entries(queries: np.ndarray) -> np.ndarray:
        return np.concatenate([descend(layers[:-1], vectors, queries[i : i + batch], len(vectors)) for i in range(0, len(queries), batch)])

    rng = np.random.default_rng(1)
    origin = rng.permutation(len(vectors))[:AUDIT]
    sample = rng.permutation(len(queries))[:AUDIT]
    probes = np.concatenate([queries[sample], _moved(vectors[origin], least, rng)])
    true = probes @ vectors.T >= least
    if same:
        true[np.arange(len(sample)), sample] = False
    wanted, start = true.sum(1), entries(probes)
    while True:
        q, v = map(np.concatenate, zip(*run(probes, start, np.arange(len(probes)), beam)))
        share = np.bincount(q, true[q, v], len(probes)) / np.maximum(wanted, 1)
        if all(share[part][wanted[part] > 0].sum() >= RECALL * (wanted[part] > 0).sum() for part in (slice(len(sample)), slice(len(sample), None))):
            break
        if beam >= len(vectors):
            return _compared(vectors, queries, least)
        beam *= 2
    pairs = run(queries, entries(queries), np.arange(len(queries)), beam)
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _save(**arrays: np.ndarray) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def _index(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """A shard's vectors and graph, as one value."""
    table = table.sort_by("vec_id")
    rows = np.array(table["embedding"].to_pylist(), np.float32)
    unit = (rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)).astype(np.float32)
    order = np.random.default_rng(0).permutation(len(rows))
    layers = build(unit[order])
    data = _save(ids=table["vec_id"].to_numpy()[order], copies=table["copies"].to_numpy()[order], rows=rows[order], **{f"layer{i}": g.astype(np.int32) for i, g in enumerate(layers)})
    return pa.table({"size": pa.array([key[0].as_py()], pa.int64()), "shard": pa.array([key[1].as_py()], pa.int64()), "data": pa.array([data], pa.binary())})


def _matched(least: float):
    def match(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Links between two shards: each vector's number of them, and the smallest vector they lead to."""
        index, *other = [np.load(io.BytesIO(d)) for d in table.sort_by("shard")["data"].to_pylist()]
        same, other = not other, (other or [index])[0]
        rows, queries = (x["rows"].astype(float) for x in (index, other))
        rows, queries = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rows, queries))
        layers = [index[f"layer{i}"].astype(np.int64) for i in range(len(index.files) - 3)]
        q, v = links(layers, rows.astype(np.float32), queries.astype(np.float32), least, same)
        if same:
            q, v = np.unique(np.stack([np.maximum(q, v), np.minimum(q, v)])[:, q != v], axis=1)
        right = np.concatenate([np.einsum("kd,kd->k", queries[q[i : i + 100_000]], rows[v[i : i + 100_000]]) >= least for i in range(0, len(q), 100_000)] or [np.empty(0, bool)])
        q, v = q[right], v[right]
        ids = index["ids"] if same else np.concatenate([index["ids"], other["ids"]])
        copies = index["copies"] if same else np.concatenate([index["copies"], other["copies"]])
        q = q if same else q + len(rows)
        count = np.bincount(q, copies[v], len(ids)) + np.bincount(v, copies[q], len(ids))
        group = ids.copy()
        while True:
            before = group.copy()
            low = np.minimum(group[q], group[v])
            np.minimum.at(group, q, low)
            np.minimum.at(group, v, low)
            if (group == before).all():
                break
        linked = count > 0
        return pa.table({"vec_id": ids[linked], "n": count[linked].astype(np.int64), "least": group[linked]})

    return match


def near_groups(embeddings: DataFrame, least: float = 0.9, shards: int | None = None) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector."""
    spark = embeddings.sparkSession
    path = scratch_path(spark, "vectors")
    rows = embeddings.select("vec_id", "embedding").where(F.col("vec_id").isNotNull())
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.coalesce(sound, F.lit(False)))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct.write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    shards = shards or max(SHARDS, -(-distinct.count() // SHARD_VECTORS))
    dealt = distinct.withColumns({"size": F.size("embedding").cast("long"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards))})
    dealt.groupBy("size", "shard").applyInArrow(_index, "size bigint, shard bigint, data binary").write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    other = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("other")
    pairs = index.select("*", other).select("size", "shard", "data", F.least("shard", "other").alias("a"), F.greatest("shard", "other").alias("b"))
    present = index.select("size", F.col("shard").alias("b"))
    pairs = pairs.join(present, ["size", "b"], "left_semi").join(present.withColumnRenamed("b", "a"), ["size", "a"], "left_semi")
    pairs.groupBy("size", "a", "b").applyInArrow(_matched(least), "vec_id bigint, n bigint, least bigint").write.parquet(f"{path}/links")
    found = spark.read.parquet(f"{path}/links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    classes = distinct.join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    named = usable.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
