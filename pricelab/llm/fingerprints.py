"""Threshold-scaled sketches: a document's shingle hashes below a fixed
fraction of all hash values.

A sketch grows with its document, so those of very unequal documents can be
compared: the part of the smaller document that the larger contains shows in
their sketches alike.  The sketch of two documents together is the union of
their sketches.  A document so short that no hash is below the fraction keeps
its smallest one, which tells whether it equals another, but not whether a
longer one contains it.

* A null or empty text, or one without words, has an empty sketch; two empty
  sketches are alike (1.0), an empty one and another are not (0.0).
* A text with fewer words than a shingle has one shingle, all its words.
* Equal texts have equal sketches.  Texts that differ in white space or in the
  case of A-Z only also do.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm import order
from pricelab.llm.hashing import shingles

#: Words of a shingle, and one in how many shingle hashes is kept.
SHINGLE_WORDS, ONE_IN = 5, 4


def sketch(text: str | None, one_in: int = ONE_IN, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes below 2**64 / ``one_in``."""
    return _below(shingles(text, size), one_in)


def _below(hashes: np.ndarray, one_in: int) -> np.ndarray:
    kept = hashes[hashes < np.uint64((1 << 64) // one_in)]
    return kept if len(kept) else hashes[:1]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the documents' shingle sets."""
    if not len(a) and not len(b):
        return 1.0
    both = np.intersect1d(a, b, assume_unique=True).size
    return both / (len(a) + len(b) - both)


def containment(a: np.ndarray, b: np.ndarray, one_in: int = ONE_IN) -> float | None:
    """Estimated share of the first document's shingles that the second has;
    None, for unknown, where the first has no hash below the fraction."""
    if not len(a):
        return 1.0
    a = a[a < np.uint64((1 << 64) // one_in)]
    return np.intersect1d(a, b, assume_unique=True).size / len(a) if len(a) else None


def merge(*sketches: np.ndarray, one_in: int = ONE_IN) -> np.ndarray:
    """The sketch of all the documents together."""
    return _below(np.unique(np.concatenate(sketches)), one_in) if sketches else np.empty(0, np.uint64)


def to_text(hashes: np.ndarray) -> str:
    """Hexadecimal form, 16 digits for each hash."""
    return hashes.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64)


def edited_pairs(docs: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """How far fingerprints follow an edit: each document against a copy whose
    last quarter is replaced by the beginning of the next document, and
    against that next document.

    Documents follow each other by ``doc_id``, the first after the last; equal
    ids in any order.  Rows without a ``doc_id`` have no place in that order
    and are left out.  Lengths are in code points.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("lent", "ascending"), ("doc_id", "ascending")])
        texts = [t or "" for t in table["text"].to_pylist()]
        sketches = [sketch(t, one_in) for t in texts]
        own = table.num_rows - sum(table["lent"].to_pylist())
        made = []
        for i in range(own):
            text, after = texts[i], (i + 1) % len(texts)
            cut = len(text) // 4
            edited = text[: len(text) - cut] + texts[after][:cut]
            changed = sketch(edited, one_in)
            made.append((
                len(text), hashlib.sha256(edited.encode()).hexdigest(), to_text(sketches[i]), to_text(changed),
                similarity(sketches[i], changed), similarity(sketches[i], sketches[after]),
            ))
        columns = zip(*made) if made else [[]] * len(kinds)
        return pa.table([table["doc_id"][:own], *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)

    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return order.with_following(docs).groupBy("run").applyInArrow(compare, schema)
