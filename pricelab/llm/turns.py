"""The tree of all beginnings that conversations share.

A conversation is a key: a digest of fixed width for each turn, one after
another.  Distinct conversations are dealt over tasks by ranges of keys, and each
task puts its own into an adaptive radix tree.  The turns that lie on its
branches are the nodes of the result.  Ranges of keys are also ranges of the whole
tree, so only the nodes above a task's first and last key can go on in another
task; these few are added up at the end.

* A conversation is ``conv_id`` and ``turns``, an array of (role, text).  A null
  role or text counts as empty, and a null array as no turns.
* Rows with the same ``conv_id`` are conversations of their own with the same name.
  Rows without one are left out.
* Without conversations there is no tree, not even a root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.sources.tables import scratch_path

#: Bytes of a turn's digest.
WIDTH = 16
#: Children that a node keeps in a sorted list; with more, it has a place for every byte.
LISTED = 48


class Node:
    """A branch of the radix tree: the bytes that lead to it (``label``), its
    children by their first byte, and the value of the key that ends here.

    ``passing`` is the value of some key that goes through the node.
    """

    __slots__ = ("label", "firsts", "children", "value", "passing")

    def __init__(self, label: bytes, value, passing):
        self.label, self.value, self.passing = label, value, passing
        self.firsts: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, first: int) -> Node | None:
        if self.firsts is None:
            return self.children[first]
        at = bisect_left(self.firsts, first)
        return self.children[at] if at < len(self.firsts) and self.firsts[at] == first else None

    def put(self, child: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        first = child.label[0]
        if self.firsts is not None:
            at = bisect_left(self.firsts, first)
            if at < len(self.firsts) and self.firsts[at] == first:
                self.children[at] = child
                return
            if len(self.firsts) < LISTED:
                self.firsts.insert(at, first)
                self.children.insert(at, child)
                return
            wide: list[Node | None] = [None] * 256
            for byte, old in zip(self.firsts, self.children):
                wide[byte] = old
            self.firsts, self.children = None, wide
        self.children[first] = child


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two strings begin with in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def insert(root: Node, key: bytes, value) -> None:
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(Node(key[at:], value, value))
            return
        if not key.startswith(below.label, at):
            same = _shared(below.label, key[at : at + len(below.label)])
            above = Node(below.label[:same], None, below.passing)
            below.label = below.label[same:]
            above.put(below)
            node.put(above)
            below = above
        node, at = below, at + len(below.label)
    node.value = value


_NODES = "depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, ends string, path binary, above binary, size bigint"


def _tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a range of keys.  Those above its first and last key have
    a digest of their ``path``, and leave out what such nodes below them add."""
    root, last = Node(b"", None, None), b""
    first = None
    for batch in batches:
        keys, *values = (batch.column(n).to_pylist() for n in ("key", "sizes", "n", "conv_id", "ends"))
        for key, value in zip(keys, zip(*values)):
            insert(root, key, value)
            first, last = key if first is None else min(first, key), max(last, key)
    if first is None:
        return
    # Every turn on a branch is a node; parents come before their children, and these in order of their keys.
    parent, depth, size, value = [-1], [0], [0], [root.value]
    waiting = [(child, 0, 0) for child in reversed(root.children) if child]
    while waiting:
        branch, at, above = waiting.pop()
        end = at + len(branch.label)
        for turn in range(at // WIDTH, end // WIDTH):
            parent.append(above)
            depth.append(turn + 1)
            size.append(branch.passing[0][turn])
            value.append(None)
            above = len(parent) - 1
        value[above] = branch.value if branch.value else value[above]
        waiting += [(child, end, above) for child in reversed(branch.children) if child]
    count = len(parent)
    n, least = [v[1] if v else 0 for v in value], [v[2] if v else None for v in value]
    paths = _open_paths(first, last, parent, depth)
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for i in range(count - 1, -1, -1):
        up, is_open = parent[i], i in paths
        if not is_open:
            leaves[i] = leaves[i] or 1
            saved[i] += (n[i] - 1) * size[i]
        if up >= 0:
            n[up] += n[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
            if not is_open:
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]
    columns = [
        depth, least, [None if p < 0 or p in paths else least[p] for p in parent], n, children, leaves, saved,
        [v[3] if v else None for v in value], [paths.get(i) for i in range(count)], [paths.get(p) for p in parent], size,
    ]
    for start in range(0, count, 65_536):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[start : start + 65_536], t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 6, pa.string(), pa.binary(), pa.binary(), pa.int64()))],
            names=[c.split()[0] for c in _NODES.split(", ")],
        )


def _open_paths(first: bytes, last: bytes, parent: list[int], depth: list[int]) -> dict[int, bytes]:
    """Digests of the nodes above the first and the last key, and of their own.

    The first key's node is the first that has its depth, as nothing comes
    before it but what is above it; the last key's is the last node of all.
    """
    found = {}
    for key, node in ((first, len(first) // WIDTH), (last, len(parent) - 1)):
        digests, state = [hashlib.md5()], hashlib.md5()
        for at in range(0, len(key), WIDTH):
            state.update(key[at : at + WIDTH])
            digests.append(state.copy())
        while node >= 0:
            found[node] = digests[depth[node]].digest()
            node = parent[node]
    return found


def _joined(table: pa.Table) -> pa.Table:
    """Nodes that lie in several tasks' ranges, added up from the deepest to the root."""
    merged: dict[bytes, dict] = {}
    for row in table.to_pylist():
        node = merged.setdefault(row["path"], row)
        if node is not row:
            for name in ("n_convs", "n_children", "n_leaves", "saved"):
                node[name] += row[name]
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["ends"] = node["ends"] or row["ends"]
    for node in sorted(merged.values(), key=lambda row: -row["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved"] += (node["n_convs"] - 1) * node["size"]
        above = merged.get(node["above"])
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved"] += node["saved"]
    for node in merged.values():
        node["parent_conv_id"] = merged[node["above"]]["conv_id"] if node["above"] else None
    return pa.Table.from_pylist(list(merged.values()), schema=table.schema)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in order, joined by commas, for each stretch of rows with the same key."""
    names = ["key_id", "least", "n", "ids"]
    for batch in batches:
        keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        made = [(keys[a], ids[a], b - a, ",".join(map(str, ids[a:b]))) for a, b in zip(starts, [*starts[1:], len(keys)])]
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), (pa.binary(), pa.int64(), pa.int64(), pa.string()))], names=names)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key: its least id, how many there are, and the SHA-256 of all its pieces in order."""
    key, least, n, state = None, 0, 0, hashlib.sha256()
    names, kinds = ["key_id", "conv_id", "n", "ends"], (pa.binary(), pa.int64(), pa.int64(), pa.string())
    row = lambda: (key, least, n, state.hexdigest())
    for batch in batches:
        made = []
        for new, first, count, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if new != key:
                if key is not None:
                    made.append(row())
                key, least, n, state = new, first, 0, hashlib.sha256()
            state.update(("," if n else "").encode() + ids.encode())
            n += count
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), kinds)], names=names)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row(), kinds)], names=names)


def gather(rows: DataFrame, keys: tuple[str, ...] = ("conv_id",)) -> DataFrame:
    """``keys`` and ``turns`` of each conversation, from one row per turn
    (``turn``, ``role``, ``text``): by turn, null first, then by role and text."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(*keys).agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every beginning of a conversation, from the empty one on, with its conversations.

    ``conv_id`` is the smallest id among them and names the node together with
    its ``depth`` in turns; ``parent_conv_id`` that of the beginning that is
    one turn shorter.  ``n_convs`` counts them, ``n_children`` the different
    next turns, ``n_leaves`` the beginnings in the subtree that no conversation
    continues.  ``saved_tokens`` is what the subtree saves if every shared turn
    is read once, in characters.  ``ends_sha256`` is the digest of the
    ids of the conversations that end here, in order and joined by commas.
    """
    spark = conversations.sparkSession
    path = scratch_path(spark, "turns")
    text = lambda t, name: F.coalesce(t[name], F.lit(""))
    digest = lambda t: F.md5(F.encode(F.concat(F.length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")), "UTF-8"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    keyed = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("key"),
        F.transform(turns, lambda t: F.length(text(t, "text"))).alias("sizes"),
    )
    keyed.withColumn("key_id", F.unhex(F.md5("key"))).write.parquet(f"{path}/keys")
    keyed = spark.read.parquet(f"{path}/keys")

    pieces = keyed.select("key_id", "conv_id").repartitionByRange("key_id", "conv_id").sortWithinPartitions("key_id", "conv_id")
    pieces = pieces.mapInArrow(_pieces, "key_id binary, least bigint, n bigint, ids string")
    ended = pieces.repartition("key_id").sortWithinPartitions("key_id", "least").mapInArrow(_hashed, "key_id binary, conv_id bigint, n bigint, ends string")
    distinct = keyed.join(ended, ["key_id", "conv_id"]).select("key", "sizes", "n", "conv_id", "ends")
    distinct.repartitionByRange("key").mapInArrow(_tree, _NODES).write.parquet(f"{path}/nodes")

    nodes = spark.read.parquet(f"{path}/nodes")
    across = nodes.where("path is not null").groupBy().applyInArrow(_joined, _NODES)
    across.write.parquet(f"{path}/across")
    across = spark.read.parquet(f"{path}/across")
    within = nodes.where("path is null").join(across.select(F.col("path").alias("above"), F.col("conv_id").alias("outer")), "above", "left")
    within = within.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "outer"))
    long = lambda name, new: F.col(name).cast("long").alias(new)
    return within.select(*across.columns).unionByName(across).select(
        "conv_id", long("depth", "depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", long("saved", "saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
