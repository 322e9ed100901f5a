"""Ranked search for words: the documents that score highest for each query.

Every task inverts its documents in blocks and works through a query's terms
one at a time, the rarest first.  A document gets an accumulator when a term
first names it.  Once the terms that are left can't lift a new document to the
score of the best ones so far, no more accumulators are made, and only those that
exist are kept up to date.  So all scores are exact, and so are the ranks.

* Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
  with A-Z in lower case.  A null text has none.
* Documents without a term don't count.  Equal scores are ranked by ``doc_id``.
* Rows without a ``doc_id`` are left out; repeated ones are ranked each.
* Queries with the same ``item_id`` are one, with the terms of all their different texts.
  A query without terms, or whose terms no document has, has no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelab.llm import rows
from pricelab.sources.tables import scratch_path

#: Documents that are inverted together.
BLOCK = 4096
#: Characters of queries that are answered in one pass over the documents, about.
QUERY_CHARS = 1 << 24

#: Every byte as it counts in a term: letters in lower case, digits, and bytes of characters beyond ASCII; a space for all else.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_INDEX = "ids array<bigint>, sizes array<bigint>, terms array<int>, held array<int>, places array<int>, times array<int>"


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def _inverted(known: dict[bytes, int]):
    """Blocks of documents: their ids and numbers of terms, and for each known
    term in them how many hold it, which, and how often."""
    lists = lambda *values: pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in values], names=["ids", "sizes", "terms", "held", "places", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows.slices(batches, BLOCK):
            sizes, found, times, counts = [], [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                tally = Counter(map(known.get, words))
                tally.pop(None, None)
                sizes.append(len(words))
                counts.append(len(tally))
                found += tally.keys()
                times += tally.values()
            found, times = np.array(found, np.int32), np.array(times, np.int32)
            places = np.repeat(np.arange(len(sizes), dtype=np.int32), counts)
            order = np.argsort(found, kind="stable")
            term, held = np.unique(found, return_counts=True)
            yield lists(batch.column(0).to_numpy(zero_copy_only=False), np.array(sizes, np.int64), term, held.astype(np.int32), places[order], times[order])

    return run


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _accumulate(total: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], least: int, k: int) -> None:
    """Add up the scores of all documents that can be among the ``k`` best.

    ``postings`` are the terms' documents and what each gains, rarest term
    first; ``least`` is a score that ``k`` documents are known to have.
    """
    left = np.cumsum([gain.max() for _, gain in postings][::-1])[::-1]
    alive = None
    for (places, gain), most in zip(postings, left):
        if alive is None:
            if most >= least and len(total) >= k:
                least = max(least, int(np.partition(total, -k)[-k]))
            if most < least:
                alive = total > 0
        if alive is None:
            total[places] += gain
        else:
            living = alive[places]
            total[places[living]] += gain[living]


def _ranked(queries: list[tuple[int, list[tuple[int, int]]]], weight: dict[int, int], n_docs: int, n_terms: int, k: int):
    """Each query's best documents among those of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item, _ in queries}
        for batch in batches:
            for ids, sizes, term, held, places, times in zip(*(map(lambda v: v.values.to_numpy(), c) for c in batch.columns)):
                length = 75 + 25 * sizes * n_docs // n_terms
                gain = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 12 * length[places])
                ends = np.cumsum(held)
                where = {t: slice(e - h, e) for t, e, h in zip(term.tolist(), ends.tolist(), held.tolist())}
                for item, wanted in queries:
                    postings = [(places[where[t]], gain[where[t]] * (weight[t] * n)) for t, n in wanted if t in where]
                    if not postings:
                        continue
                    known, scores = best[item]
                    total = np.zeros(len(ids), np.int64)
                    _accumulate(total, postings, int(scores[-1]) if len(scores) == k else 0, k)
                    new = np.flatnonzero(total > (scores[-1] - 1 if len(scores) == k else 0))
                    if len(new):
                        best[item] = _best(np.concatenate([known, ids[new]]), np.concatenate([scores, total[new]]), k)
        if not queries:
            return
        item = [np.full(len(found), i) for i, (found, _) in best.items()]
        found = [np.concatenate(c) for c in (item, *zip(*best.values()))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["item", "doc_id", "score"])

    return run


def _search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    wanted: dict[int | None, Counter] = {}
    for item, text in queries.distinct().collect():
        wanted.setdefault(item, Counter()).update(terms(text))
    known = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    path = scratch_path(spark, "lexical")
    docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()).mapInArrow(_inverted(known), _INDEX).write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = index.agg(
        F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))
    ).first()
    held = index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).groupBy("t.terms").agg(F.sum("t.held"))
    held = dict(map(tuple, held.collect())) if n_docs else {}
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
    items = list(wanted)
    asked = [(i, sorted(((known[t], n) for t, n in wanted[item].items() if known[t] in held), key=lambda t: (held[t[0]], t))) for i, item in enumerate(items)]
    found = index.mapInArrow(_ranked(asked, weight, n_docs or 0, n_terms or 1, k), "item bigint, doc_id bigint, score bigint")
    names = spark.createDataFrame(list(enumerate(items)), f"item bigint, item_id {queries.schema['item_id'].dataType.simpleString()}")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, query_chars: int = QUERY_CHARS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    Scores follow BM25 in whole numbers: a term's weight by its rarity, times
    what its occurrences in the document are worth beside the document's length.
    Very many queries are answered in several passes over the documents.
    """
    queries = queries.select("item_id", "text")
    passes = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // query_chars
    deal = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    parts = [_search(docs, queries.where(deal == i) if passes > 1 else queries, k) for i in range(passes)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
