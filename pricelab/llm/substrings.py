"""Removal of passages that an earlier document already has.

An index of phrases, in place of a greedy Relative Lempel-Ziv parse: documents
are split into factors against reference blocks, the documents of one run of
ids each.  The index holds the first block of every phrase of 13 words; it is itself cut into parts by hash.
A factor grows from a phrase that the index knows for as long as the phrases
that follow come from the same block.  Phrases that reach over the end of a
factor are looked up like all others, so that no repeated phrase is missed
where one factor ends and the next begins.

* Order is that of ``doc_id``: the first document with a passage keeps it.
  Rows with equal ids don't count as earlier than each other.
* Rows without a ``doc_id`` have no place in that order and are left out.
* A null or empty text has no words; nothing is removed from texts shorter
  than a phrase.
* Phrases are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.hashing import runs, word_hashes
from pricelab.llm.order import RUN_BITS, run_of

PHRASE_WORDS = 13
#: Of a phrase's hash, the bytes that are sent; the part of the index it is in holds most of the eighth.
SENT_BYTES = 7
_LOW = np.uint64((1 << 8 * SENT_BYTES) - 1)
#: Stands for the block of a phrase that no earlier document has.
NEW = np.iinfo(np.int64).min


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // SENT_BYTES, 8), np.uint8)
    wide[:, :SENT_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, SENT_BYTES)
    return wide.view("<u8").ravel().astype(np.uint64)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of the index that a phrase belongs to, by the upper half of its hash."""
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def phrase_index(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """Rows (part, blocks, counts, phrases): the distinct phrases of each
    block within one batch of rows, block after block."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(0).to_numpy() >> RUN_BITS
            texts = batch.column(1)
            hashes, owners = [], []
            for b in np.unique(block):
                own = [runs(word_hashes((texts[int(i)].as_py() or "").encode().split()), size) for i in np.flatnonzero(block == b)]
                own = np.unique(np.concatenate(own))
                hashes.append(own)
                owners.append(np.full(len(own), b))
            if not hashes:
                continue
            hashes, owners = np.concatenate(hashes), np.concatenate(owners)
            part = _part(hashes, parts)
            order = np.argsort(part, kind="stable")
            hashes, owners, part = hashes[order], owners[order], part[order]
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
            made = []
            for start, end in zip(edges, edges[1:]):
                blocks, counts = np.unique(owners[start:end], return_counts=True)
                made.append((int(part[start]), blocks.tolist(), counts.tolist(), _pack(hashes[start:end])))
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names=["part", "blocks", "counts", "phrases"])

    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    return docs.select("doc_id", "text").mapInArrow(collect, "part bigint, blocks array<bigint>, counts array<bigint>, phrases binary")


def _repeated(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """For each block, its phrases in this part of the index that an earlier block has, and the first such block."""
    phrases = np.concatenate([_unpack(p) for p in table["phrases"].to_pylist()])
    blocks = np.concatenate([np.repeat(b, c) for b, c in zip(table["blocks"].to_pylist(), table["counts"].to_pylist())])
    order = np.lexsort((blocks, phrases))
    phrases, blocks = phrases[order], blocks[order]
    starts = np.flatnonzero(np.diff(phrases, prepend=~phrases[:1]))
    first = np.repeat(blocks[starts], np.diff(starts, append=len(phrases)))
    later = np.flatnonzero(blocks > first)
    later = later[np.argsort(blocks[later], kind="stable")]
    edges = np.flatnonzero(np.diff(blocks[later], prepend=-(1 << 62), append=1 << 62)) if len(later) else []
    made = [(int(blocks[later[s]]), _pack(phrases[later[s:e]]), first[later[s:e]].astype("<i8").tobytes()) for s, e in zip(edges, edges[1:])]
    columns = zip(*made) if made else ([], [], [])
    return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=["run", "phrases", "sources"])


def _factors(sources: np.ndarray, size: int) -> list[dict[str, int]]:
    """Factors from the block of each phrase (``NEW`` where there is none): runs of phrases with one block, as first word, words and block."""
    starts = np.flatnonzero(np.diff(sources, prepend=~sources[:1]))
    ends = np.append(starts[1:], len(sources))
    return [{"start": int(s), "length": int(e - s + size - 1), "block": int(sources[s])} for s, e in zip(starts, ends) if sources[s] != NEW]


def remove_repeats(docs: DataFrame, size: int = PHRASE_WORDS, parts: int | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, the kept words as ``text``, and
    ``factors``: the repeated passages (first word, words, reference block).

    ``parts`` is the number of parts of the index, each of which is sorted in
    one task: by default four for each shuffle partition of the session.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    known = phrase_index(docs, size, parts).groupBy("part").applyInArrow(_repeated, "run bigint, phrases binary, sources binary")

    def parse(key: tuple[pa.Scalar, ...], own: pa.Table, found: pa.Table) -> pa.Table:
        own = own.sort_by("doc_id")
        ids = own["doc_id"].to_numpy()
        words = [(t or "").encode().split() for t in own["text"].to_pylist()]
        hashes = [runs(word_hashes(w), size) & _LOW for w in words]
        ends = np.cumsum([0, *map(len, hashes)])
        phrases = np.concatenate([*hashes, np.empty(0, np.uint64)])
        rank = np.repeat(np.unique(ids, return_inverse=True)[1], np.diff(ends)) if len(ids) else np.empty(0, np.int64)
        values, place = np.unique(phrases, return_inverse=True)
        first = np.full(len(values), len(ids) + 1)
        np.minimum.at(first, place, rank)
        source = np.where(rank > first[place], key[0].as_py() if len(ids) else 0, NEW)
        if found.num_rows and len(values):
            there = np.concatenate([_unpack(p) for p in found["phrases"].to_pylist()])
            blocks = np.concatenate([np.frombuffer(s, "<i8") for s in found["sources"].to_pylist()])
            at = np.minimum(np.searchsorted(values, there), len(values) - 1)
            right = values[at] == there
            earlier = np.full(len(values), NEW)
            earlier[at[right]] = blocks[right]
            source = np.where(earlier[place] != NEW, earlier[place], source)
        made = []
        for i, w in enumerate(words):
            factors = _factors(source[ends[i] : ends[i + 1]], size)
            change = np.zeros(len(w) + 1, np.int64)
            for f in factors:
                change[f["start"]] += 1
                change[f["start"] + f["length"]] -= 1
            kept = np.cumsum(change[:-1]) == 0
            text = b" ".join([x for x, k in zip(w, kept.tolist()) if k] if factors else w)
            made.append((len(w), len(w) - int(kept.sum()), text.decode(), factors))
        columns = zip(*made) if made else ([], [], [], [])
        return pa.table([own["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)

    factor = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("block", pa.int64())])
    kinds, names = [pa.int64(), pa.int64(), pa.string(), pa.list_(factor)], ["doc_id", "n_words", "n_removed", "text", "factors"]
    runs_of_docs = docs.withColumn("run", run_of()).groupBy("run")
    return runs_of_docs.cogroup(known.groupBy("run")).applyInArrow(
        parse, "doc_id bigint, n_words bigint, n_removed bigint, text string, factors array<struct<start:int,length:int,block:bigint>>"
    )
