"""Byte-level BPE encoding and decoding of whole texts.

A rank file (one base64 token and its rank per line) is turned into a
``tokenizers`` model.  Texts are cut at single spaces between visible
characters, where no match of the split pattern can cross, so that each
distinct piece is encoded once per task and then looked up.  For the same reason
new pieces can be encoded as one text, and their tokens told apart by their sizes.

* A null text is encoded as the empty text: no tokens.
* Offsets are those of characters: a character whose bytes are split over
  several tokens belongs to each of them.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricelab.llm import rows

#: Pieces of text that a task remembers with their tokens (about 200 bytes each), and the longest piece kept.
CACHE_PIECES, CACHE_CHARS = 250_000, 48
#: New pieces that are encoded as one text: the encoder needs far more memory for a text than its tokens take.
JOINED_PIECES = 2000
#: Tokens that are decoded at once.
DECODED = 1 << 18


def byte_alphabet() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _halves(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens whose merge makes ``token``: what merging by rank leaves before its last step."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        _, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """A ``tokenizers`` model that encodes by these ranks, as JSON."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    shown = byte_alphabet()
    name = lambda token: "".join(map(shown.__getitem__, token))
    merges = [tuple(map(name, _halves(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    tokenizer = Tokenizer(models.BPE({name(t): r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


def _encoder(model: str, sizes: np.ndarray):
    """A function from texts to their token ids, as the bytes of 32-bit numbers.

    ``sizes`` are the tokens' sizes in bytes.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(model)
    boundary, beside = re.compile(r"(?<=\S)(?= \S)"), re.compile(r"^\s|\s$|\s | \s")
    known: dict[str, bytes] = {}

    def cut(text: str) -> list[str]:
        # Quicker where every space stands alone between visible characters.
        if beside.search(text):
            return boundary.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + piece for piece in rest]]

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def learn(pieces: set[str]) -> None:
        """Add pieces to the known ones.  Those after a text's first begin at a boundary, so they can be joined."""
        inner = [piece for piece in pieces if piece[:1] == " " and piece[1:] and not piece[1].isspace()]
        for piece in pieces.difference(inner):
            known[piece] = ids_of(piece).tobytes()
        for first in range(0, len(inner), JOINED_PIECES):
            joined = inner[first : first + JOINED_PIECES]
            ids = ids_of("".join(joined))
            ends = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([len(piece.encode()) for piece in joined])) + 1
            ids, start = ids.tobytes(), 0
            for piece, end in zip(joined, (4 * ends).tolist()):
                known[piece] = ids[start:end]
                start = end

    def encode(texts: list[str]) -> list[bytes]:
        cuts = list(map(cut, texts))
        new = set().union(*cuts).difference(known)
        if len(known) + len(new) > CACHE_PIECES:
            known.clear()
            new = set().union(*cuts)
        learn(new)
        ids = [b"".join(map(known.__getitem__, pieces)) for pieces in cuts]
        for piece in new:
            if len(piece) > CACHE_CHARS:
                del known[piece]
        return ids

    return encode


def character_offsets(text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end character of each token, from the tokens' sizes in bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(sizes)
    return character[ends - sizes].astype(np.int32), (character[ends - 1] + 1).astype(np.int32)


def _lists(values: list[bytes]) -> pa.Array:
    """A list of numbers for each run of bytes."""
    ends = np.cumsum([0, *(len(v) // 4 for v in values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(values), np.int32)))


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in the lists of a column, and how many are in each; none for null."""
    return column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()


def encode(docs: DataFrame, rank_file: str, offsets: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``token_ids`` of every row; with ``offsets`` also the
    tokens' first and end characters (``starts``, ``ends``)."""
    spark: SparkSession = docs.sparkSession
    ranks = read_ranks(rank_file)
    sent = spark.sparkContext.broadcast((tokenizer_json(ranks), np.array([len(t) for t in sorted(ranks, key=ranks.get)])))

    def make():
        model, sizes = sent.value
        to_ids = _encoder(model, sizes)

        def run(texts):
            texts = [t or "" for t in texts]
            ids = to_ids(texts)
            if not offsets:
                return [_lists(ids)]
            places = [character_offsets(t, sizes[np.frombuffer(i, np.int32)]) for t, i in zip(texts, ids)]
            return [_lists(ids), *(_lists([p[end].tobytes() for p in places]) for end in (0, 1))]

        return run

    names = ["token_ids", "starts", "ends"] if offsets else ["token_ids"]
    return rows.map_texts(docs, [id_column], text_column, [(n, "array<int>", pa.list_(pa.int32())) for n in names], make)


def _decoder(tokens: list[bytes]):
    """A function from the token ids of several texts, and their numbers, to the texts' bytes."""
    table, sizes = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens])
    starts = np.cumsum(sizes) - sizes

    def part(ids: np.ndarray) -> bytes:
        taken = sizes[ids]
        return table[np.arange(taken.sum()) + np.repeat(starts[ids] - np.cumsum(taken) + taken, taken)].tobytes()

    def decode(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        data = b"".join([part(ids[i : i + DECODED]) for i in range(0, len(ids), DECODED)])
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])

    return decode


def decode(encoded: DataFrame, rank_file: str, keep: list[str], ids_column: str = "token_ids") -> DataFrame:
    """``keep`` columns and ``decoded``, the bytes that the tokens stand for.

    Bytes, not text: a run of tokens may begin or end within a character.  The
    bytes of a whole text are its UTF-8 form, so ``decode(decoded, 'UTF-8')``
    gives it back.  Null ids give no bytes.
    """
    ranks = read_ranks(rank_file)
    sent = encoded.sparkSession.sparkContext.broadcast(sorted(ranks, key=ranks.get))

    def make():
        to_bytes = _decoder(sent.value)
        return lambda lists: [to_bytes(*lists)]

    return rows.map_texts(encoded, keep, ids_column, [("decoded", "binary", pa.binary())], make, _runs)


def round_trip(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``token_ids`` and ``decoded`` of every row: what
    :func:`encode` and then :func:`decode` give, in one pass over the texts, so
    that a task needs one Python process and sends its tokens once."""
    ranks = read_ranks(rank_file)
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer_json(ranks), sorted(ranks, key=ranks.get)))

    def make():
        model, tokens = sent.value
        to_ids, to_bytes = _encoder(model, np.array([len(t) for t in tokens])), _decoder(tokens)

        def run(texts):
            ids = to_ids([t or "" for t in texts])
            return [_lists(ids), to_bytes(np.frombuffer(b"".join(ids), np.int32), np.array([len(i) // 4 for i in ids]))]

        return run

    fields = [("token_ids", "array<int>", pa.list_(pa.int32())), ("decoded", "binary", pa.binary())]
    return rows.map_texts(docs, [id_column], text_column, fields, make)
