"""Exact join of documents by the Jaccard similarity of their word n-grams.

Jaccard distance is a metric, so documents near each other are about equally
far from any third one.  Within a group of documents that may be alike, some
serve as pivots: each document belongs to the region of its nearest pivot and
visits every other region that, by the triangle inequality, can hold a
document within reach.  Regions are joined in blocks of bounded size.

Most documents of a corpus are at distance one from each other, where no pivot
tells them apart.  So the groups come from signatures first: shingles are dealt
into more classes than two linked documents can differ in, hence these agree
in one whole class at least.  Documents that share a class form a group.  Each goes
by the smallest of its signatures, which its near copies mostly have too, so that
ties are needed only where that differs.
Shingles that very many documents have are left out of the classes as long as a
document has enough others, so that a shared passage alone makes no group.
Large groups are taken apart by profiles of counts, which bound the distance too.

* Documents link when 100 * intersection >= ``percent`` * union.
* Texts with fewer words than a shingle are one shingle; null texts and those
  without words have none, link with nothing and are their own component.
* Documents with equal shingle sets are joined once, by the smallest id.
* A repeated row has a row of its own in the result, with the same component.
* Rows without a ``doc_id`` can't be named in a component and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm import membership, rows
from pricelab.llm.components import components
from pricelab.llm.hashing import scramble, shingles
from pricelab.sources.tables import scratch_path

#: Documents of a region that are compared in one task, with as many visitors; most pivots of a group.
BLOCK, MOST_PIVOTS = 96, 48
#: Documents whose profiles are compared in one task, with as many others.
PROFILE_BLOCK = 512
#: Documents whose signatures are held at once: each has hundreds, which are copied several times as they are put in order.
SIGNED_ROWS = 1024
#: Shingles are counted in 2**22 buckets by their hashes, whatever the size of the corpus.
BUCKET_BITS = 22


def size_bands(percent: int, largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Bands of set sizes such that linked documents are in the same or the next one.

    Gives the first size of each band, and the most shingles that two linked
    documents of the band, or of it and the one before, can differ in.
    """
    if percent >= 100:
        return np.array([1]), np.array([0, 0])
    first, differ, size = [], [], 1
    while size <= largest:
        last = max(size, 100 * size // percent)
        first.append(size)
        differ.append(2 * last * (100 - percent) // (100 + percent))
        size = last + 1
    return np.array(first), np.array(differ)


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Whether each of a fixed number of buckets of hashes holds far more shingles than most.

    A passage that many documents share fills its buckets.  Every document is
    counted; what comes back to the driver is one bit for each bucket.
    """
    slice_ = 1 << (BUCKET_BITS - 9)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BUCKET_BITS, np.uint32)
        for batch in batches:
            for text in batch.column(0):
                table[_bucket(shingles(text.as_py(), size))] += 1
        if table.any():
            packed = [zstandard.compress(part.tobytes(), 1) for part in table.reshape(-1, slice_)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums.setdefault(part, np.zeros(slice_, np.int64))
                sums[part] += np.frombuffer(zstandard.decompress(counts.as_py()), np.uint32)
        if sums:
            full = [np.packbits(s > s.mean() + 8 * np.sqrt(s.mean()) + 8).tobytes() for s in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(full, pa.binary())], names=["part", "full"])

    counts = docs.select("text").mapInArrow(rows.releasing(count), "part int, counts binary")
    found = np.zeros((512, slice_), bool)
    for part, full in counts.repartition("part").mapInArrow(total, "part int, full binary").collect():
        found[part] = np.unpackbits(np.frombuffer(full, np.uint8))
    return found.reshape(-1)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _classes(hashes: np.ndarray, classes: int, salt: int) -> np.ndarray:
    """One hash for each class that holds any of the shingles."""
    mixed = scramble(hashes + np.uint64(salt))
    dealt = (mixed % np.uint64(classes)).astype(np.int64)
    order = np.argsort(dealt, kind="stable")
    dealt = dealt[order]
    starts = np.flatnonzero(np.diff(dealt, prepend=-1))
    sums = np.add.reduceat(scramble(mixed)[order], starts) if len(starts) else np.empty(0, np.uint64)
    return scramble(sums + (dealt[starts].astype(np.uint64) << np.uint64(32)) + np.uint64(salt + 1))


def signatures(hashes: np.ndarray, first: np.ndarray, differ: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hashes of classes of the document's shingles, of which linked documents share one at least.

    Of ``differ + 1 + spare`` classes, linked documents agree in more than
    ``spare``.  So if one of them has no more than ``spare`` empty classes,
    they agree in a class that holds shingles.  A document with more empty
    ones is dealt again, into more classes and at last with the common
    shingles, which are left out at first; both then have all earlier deals.
    """
    band = int(np.searchsorted(first, len(hashes), "right")) - 1
    rare = hashes[~common[_bucket(hashes)]]
    made = [np.empty(0, np.uint64)]
    for b in (band, band + 1):
        least = int(differ[b]) + 1
        if least == 1:  # only equal sets link
            continue
        deals = [(of, spare) for of in (rare, hashes) for spare in (1 + least // 16, least, 8 * least)]
        for n, (of, spare) in enumerate(deals):
            made.append(_classes(of, least + spare, 8 * b + n))
            if len(made[-1]) >= least:
                break
        else:
            made.append(np.array([b], np.uint64))
    return np.concatenate(made)


def node_of(hashes: np.ndarray, found: np.ndarray) -> int:
    """What a document goes by when groups are formed: its smallest signature; without any, a hash of its set."""
    return int(found.min().view(np.int64)) if len(found) else xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _stars(signature: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ties all owners of a signature to the smallest: (signatures, their smallest owners, distinct ties)."""
    order = np.lexsort((owner, signature))
    signature, owner = signature[order], owner[order]
    starts = np.flatnonzero(np.diff(signature, prepend=~signature[:1]))
    least = np.repeat(owner[starts], np.diff(starts, append=len(owner)))
    ties = np.unique(np.stack([owner, least], 1)[owner != least], axis=0)
    return signature[starts], owner[starts], ties


def _pack(signature: np.ndarray, owner: np.ndarray) -> tuple[bytes, bytes]:
    """The low 48 bits of signatures that are in order of their owners, and the owners' steps."""
    return signature.view(np.uint8).reshape(-1, 8)[:, :6].tobytes(), zstandard.compress(np.diff(owner, prepend=0).tobytes(), 1)


def _unpack(signature: bytes, owner: bytes) -> tuple[np.ndarray, np.ndarray]:
    wide = np.zeros((len(signature) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(signature, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).reshape(-1), np.cumsum(np.frombuffer(zstandard.decompress(owner), np.int64))


def likely_links(docs: DataFrame, size: int, percent: int, parts: int, sent_common: Broadcast) -> DataFrame:
    """Ties (a, b) of nodes such that all documents that share a signature are connected."""
    first, differ = size_bands(percent)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(sent_common.value).astype(bool)
        for batch in rows.slices(batches, SIGNED_ROWS):
            sets, owners, seen = [], [], set()
            for text in batch.column(0):
                hashes = shingles(text.as_py(), size)
                same = xxhash.xxh3_128_digest(hashes.tobytes())
                if len(hashes) and same not in seen:
                    seen.add(same)
                    sets.append(signatures(hashes, first, differ, common))
                    owners.append(np.full(len(sets[-1]), node_of(hashes, sets[-1])))
            if not sets:
                continue
            signature, owner, ties = _stars(np.concatenate(sets), np.concatenate(owners))
            part = (((signature >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((owner, part))
            signature, owner = signature[order], owner[order]
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            made = [(p, *_pack(signature[s:e], owner[s:e]), b"") for p, (s, e) in enumerate(zip(edges, edges[1:])) if e > s]
            if len(ties):
                made.append((int(ties[0, 0]) % parts, None, None, ties.tobytes()))
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), (pa.int64(), *[pa.binary()] * 3))], names=["part", "signatures", "owners", "ties"])

    def tie(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ties = np.frombuffer(b"".join(table["ties"].to_pylist()), np.int64).reshape(-1, 2)
        packed = [_unpack(s, o) for s, o in zip(table["signatures"].to_pylist(), table["owners"].to_pylist()) if s]
        if packed:
            ties = np.concatenate([ties, _stars(*map(np.concatenate, zip(*packed)))[2]])
        ties = _forest(ties)
        return pa.table({"a": ties[:, 0], "b": ties[:, 1]})

    sent = docs.select("text").mapInArrow(rows.releasing(collect), "part bigint, signatures binary, owners binary, ties binary")
    return sent.groupBy("part").applyInArrow(tie, "a bigint, b bigint")


def common(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set with every other."""
    flat = np.concatenate([*sets, *others])
    owner = np.repeat(np.arange(len(sets) + len(others)), [len(s) for s in (*sets, *others)])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    value = np.cumsum(np.diff(flat, prepend=flat[:1]) != 0)
    shared = np.bincount(value)[value] > 1
    owner, value = owner[shared], value[shared]
    value = np.cumsum(np.diff(value, prepend=value[:1]) != 0) if len(value) else value
    total = np.zeros((len(sets), len(others)), np.float32)
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, 32_768):
        a, b = np.searchsorted(value, (low, low + 32_768))
        table = np.zeros((len(sets) + len(others), 32_768), np.float32)
        table[owner[a:b], value[a:b] - low] = 1
        total += table[: len(sets)] @ table[len(sets) :].T
    return total


def _placed(percent: int):
    reach = 2 * (100 - percent) / 100 + 1e-9

    def place(key: tuple[pa.Scalar, ...], table: pa.Table, pivots: pa.Table) -> pa.Table:
        """The region of each document, and those that it visits."""
        sets, pivots = ([np.frombuffer(s, np.uint64) for s in t["shingles"].to_pylist()] for t in (table, pivots.sort_by("doc_id")))
        both = common(sets, pivots)
        away = 1 - both / (np.array([len(s) for s in sets])[:, None] + np.array([len(p) for p in pivots]) - both)
        home = np.argmin(away, 1)
        row, region = np.nonzero(away <= away[np.arange(len(sets)), home][:, None] + reach)
        ids = table["doc_id"].to_numpy()[row]
        return pa.table({"group": np.full(len(row), key[0].as_py()), "region": region, "home": region == home[row], "doc_id": ids})

    return place


def profile(hashes: np.ndarray) -> bytes:
    """How many shingles fall into each of half as many cells, up to 255.

    Two documents differ in at least as many shingles as their profiles do.
    """
    cells = 1 << max(3, (len(hashes) // 2).bit_length())
    dealt = (scramble(hashes + np.uint64(77)) & np.uint64(cells - 1)).astype(np.int64)
    return np.minimum(np.bincount(dealt, minlength=cells), 255).astype(np.uint8).tobytes()


def _alike(percent: int):
    def alike(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Ties between documents whose profiles leave room for a link, and of which one is a row of this block."""
        ids, row, size = (table[c].to_numpy() for c in ("doc_id", "home", "n_shingles"))
        profiles = [np.frombuffer(p, np.uint8) for p in table["profile"].to_pylist()]
        cells, made = np.array([len(p) for p in profiles]), []
        for n in np.unique(cells):
            near = np.flatnonzero((cells == n) | (cells == 2 * n))
            table_ = np.stack([profiles[i].reshape(-1, n).sum(0) for i in near]).astype(np.int16)
            for k in np.flatnonzero(row[near]):
                i = near[k]
                others = np.flatnonzero((np.minimum(cells[i], cells[near]) == n) & (ids[near] != ids[i]))
                room = (size[i] + size[near[others]]) * (100 - percent) // (100 + percent)
                others, room = others[np.abs(size[i] - size[near[others]]) <= room], room[np.abs(size[i] - size[near[others]]) <= room]
                apart = np.abs(table_[others] - table_[k]).sum(1, dtype=np.int64)
                made += [(ids[i], j) for j in ids[near[others[apart <= room]]]]
        ties = _forest(np.array(made, np.int64).reshape(-1, 2))
        return pa.table({"a": ties[:, 0], "b": ties[:, 1]})

    return alike


def _forest(links: np.ndarray) -> np.ndarray:
    """As few of the links as connect the same."""
    top: dict[int, int] = {}

    def root(x):
        while top.setdefault(x, x) != x:
            top[x] = x = top[top[x]]
        return x

    kept = []
    for a, b in links.tolist():
        x, y = root(a), root(b)
        if x != y:
            top[x] = y
            kept.append((a, b))
    return np.array(kept, np.int64).reshape(-1, 2)


def _meetings(placed: DataFrame, keys: list[str], block: int) -> DataFrame:
    """Each block of the rows at ``home`` in a group with each block of all its
    rows: the rows once for every such pair (``row``, ``column``)."""
    blocks = lambda n: F.when(F.col("every") > 2 * block, F.ceil(n / F.lit(block)).cast("int")).otherwise(1)
    groups = placed.groupBy(*keys).agg(F.count_if("home").alias("own"), F.count("*").alias("every"))
    groups = groups.where("own > 0").select(*keys, blocks(F.col("own")).alias("rows"), blocks(F.col("every")).alias("columns"))
    place = lambda n, salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), n).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    met = placed.join(groups, keys)
    as_home = met.where("home").select(*keys, "doc_id", F.lit(True).alias("home"), place(F.col("rows"), 1).alias("row"), all_of("columns").alias("column"))
    as_other = met.where("not home or columns > 1").select(*keys, "doc_id", F.lit(False).alias("home"), all_of("rows").alias("row"), place(F.col("columns"), 2).alias("column"))
    return as_home.unionByName(as_other)


def _linked(percent: int):
    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Links between the documents at home in this block and all others in it, as a forest."""
        table = table.sort_by([("home", "descending"), ("doc_id", "ascending")])
        ids, home = table["doc_id"].to_numpy(), int(np.sum(table["home"].to_numpy()))
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        if not home or len(sets) < 2:
            return pa.table({"a": ids[:0], "b": ids[:0]})
        both, sizes = common(sets[:home], sets).astype(np.int64), np.array([len(s) for s in sets])
        near = 100 * both >= percent * (sizes[:home, None] + sizes[None] - both)
        ties = _forest(ids[np.stack(np.nonzero(near), 1)])
        return pa.table({"a": ties[:, 0], "b": ties[:, 1]})

    return link


def join(docs: DataFrame, size: int = 3, percent: int = 90, parts: int | None = None) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to, for every document."""
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "jaccard")
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())

    first, differ = size_bands(percent)
    sent_common = spark.sparkContext.broadcast(np.packbits(common_shingles(docs, size)))

    def measure():
        shared = np.unpackbits(sent_common.value).astype(bool)

        def run(texts):
            sets = [shingles(t, size) for t in texts]
            nodes = [node_of(s, signatures(s, first, differ, shared)) if len(s) else None for s in sets]
            return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], nodes, [profile(s) for s in sets]]
        return run

    made = [("n_shingles", "bigint", pa.int64()), ("same", "binary", pa.binary()), ("node", "bigint", pa.int64()), ("profile", "binary", pa.binary())]
    rows.map_texts(docs, ["doc_id"], "text", made, measure).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    copies = sets.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("least"), F.any_value("node").alias("node"))

    tied = components(likely_links(docs, size, percent, parts, sent_common)).withColumnRenamed("component", "top")
    grouped = copies.join(tied, "node", "left").select(F.col("least").alias("node"), F.coalesce("top", "node").alias("top"))
    several = grouped.groupBy("top").agg(F.min("node").alias("component"), F.count("*").alias("n")).where("n > 1")
    grouped.join(several, "top").select("node", "component", "n").write.parquet(f"{path}/sized")
    sized = spark.read.parquet(f"{path}/sized")

    # A passage that many documents share ties them into one large group: their profiles take it apart.
    in_large = sized.where(F.col("n") > 2 * BLOCK).select(F.col("component").alias("group"), F.col("node").alias("doc_id"), F.lit(True).alias("home"))
    profiles = _meetings(in_large, ["group"], PROFILE_BLOCK).join(sets.select("doc_id", "n_shingles", "profile"), "doc_id")
    parted = components(profiles.groupBy("group", "row", "column").applyInArrow(_alike(percent), "a bigint, b bigint"))
    groups = parted.unionByName(sized.where(F.col("n") <= 2 * BLOCK).select("node", "component"))
    counts = groups.groupBy("component").agg(F.count("*").alias("n"))
    pivots = F.least(F.ceil(F.col("n") / BLOCK), F.lit(MOST_PIVOTS))
    draw = F.shiftrightunsigned(F.xxhash64("node"), 12) / F.lit(float(1 << 52))
    groups = groups.join(counts, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("group"), F.when(F.col("n") > 2 * BLOCK, F.ceil(F.col("n") / BLOCK)).otherwise(0).alias("blocks"),
        ((F.col("n") > 2 * BLOCK) & ((draw < pivots / F.col("n")) | (F.col("node") == F.col("component")))).alias("pivot"),
    )

    def hashed():
        return lambda texts: [[shingles(t, size).tobytes() for t in texts]]

    # Always by a shuffle: the groups grow with the documents, so no size of theirs is safe to broadcast.
    # The texts of documents without a group needn't take part in it.
    groups.write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    alike, _ = membership.split(docs, groups, "doc_id")
    members = rows.map_texts(alike.join(groups.hint("merge"), "doc_id"), ["doc_id", "group", "blocks", "pivot"], "text", [("shingles", "binary", pa.binary())], hashed)
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    chosen = members.where("pivot and blocks > 0").select("group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "doc_id", "shingles")
    large = members.where("blocks > 0").select("group", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"), "doc_id", "shingles")
    placed = large.groupBy("group", "block").cogroup(chosen.groupBy("group", "block")).applyInArrow(
        _placed(percent), "group bigint, region bigint, home boolean, doc_id bigint"
    )
    placed.write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")

    tasks = _meetings(placed, ["group", "region"], BLOCK).join(members.where("blocks > 0").select("doc_id", "shingles"), "doc_id")
    links = tasks.groupBy("group", "region", "row", "column").applyInArrow(_linked(percent), "a bigint, b bigint")
    # A small group is one block: it meets itself only, so its members go straight to one task.
    small = members.where("blocks = 0").select("group", "doc_id", F.lit(True).alias("home"), "shingles")
    links = links.unionByName(small.groupBy("group").applyInArrow(_linked(percent), "a bigint, b bigint"))

    found = components(links).select(F.col("node").alias("least"), "component")
    return sets.select("doc_id", "n_shingles", "same").join(copies.select("same", "least"), "same", "left").join(found, "least", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "least", "doc_id").alias("component_id")
    )
