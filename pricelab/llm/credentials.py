"""Secrets in texts: fixed patterns, and tokens written in a learnt format.

The formats are learnt by grammar inference.  Labelled credentials make a
prefix tree over classes of characters; states whose continuations don't
differ statistically (Hoeffding's bound) are merged, which leaves a small
probabilistic automaton for each kind.  Every token of every text is then
scored: it is a secret if it fits an automaton closely, and is far likelier
there than as an ordinary word, by the pairs of characters in all texts.

* A null or empty text has no secrets.
* Spans are in code points, with the end exclusive.  Spans of the fixed
  patterns always stay; learnt ones are added where they overlap none of them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm import rows

KINDS = ("assign", "access", "hex", "learnt")
ASSIGN = re.compile(
    r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Words of which one must occur, in either case, before an assignment is looked for.
NAMES = ("passw", "secret", "token", "api")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
#: Tokens that are scored: runs of credential characters, as short as the fixed patterns take them.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as (start, kind, end), in order."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def letter(c: str) -> str:
    """Classes of characters: digits, a-f, g-z, A-F, G-Z; others stand for themselves."""
    if c.isdigit():
        return "0"
    if "a" <= c <= "z":
        return "a" if c <= "f" else "g"
    if "A" <= c <= "Z":
        return "A" if c <= "F" else "G"
    return c


#: Characters in each class, over which its probability is shared out.
CLASS_SIZE = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20}
#: Bits of a character when all 64 characters of the usual alphabets are as likely.
PLAIN_BITS = 6.0
SHAPES = {i: letter(chr(i)) for i in range(128)}
#: A token is a secret only if it is 2 ** 24 times likelier as one than as an ordinary word.
ODDS_BITS = 24.0


class Automaton:
    """A probabilistic automaton; state 0 is the start.

    ``next[state][letter]`` is a state, ``count[state][letter]`` how often it
    was taken; the letter ``""`` ends a string.
    """

    def __init__(self, strings: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]
        for string in strings:
            state = 0
            for c in map(letter, string):
                self.count[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(defaultdict(int))
                state = self.next[state][c]
            self.count[state][""] += 1

    def _differ(self, a: int, b: int, alpha: float) -> bool:
        """Whether the two states continue differently by Hoeffding's bound, here or below."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / alpha)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for c in {*self.count[a], *self.count[b]}:
                if abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > bound:
                    return True
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys() if self.next[a][c] != self.next[b][c]]
        return False

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton at ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for c, n in self.count[state].items():
                self.count[into][c] += n
            for c, below in self.next[state].items():
                if c in self.next[into]:
                    pairs.append((self.next[into][c], below))
                else:
                    self.next[into][c] = below

    def merged(self, alpha: float = 0.05) -> Automaton:
        """Merge states that don't differ, in breadth-first order."""
        done, open_ = [0], [(0, c) for c in sorted(self.next[0])]
        while open_:
            parent, c = open_.pop(0)
            state = self.next[parent][c]
            if state in done:
                continue
            same = next((x for x in done if not self._differ(x, state, alpha)), None)
            if same is None:
                done.append(state)
            else:
                self.next[parent][c] = same
                self._fold(same, state)
            open_ = [(x, c) for x in done for c in sorted(self.next[x]) if self.next[x][c] not in done]
        return self

    def bits(self, string: str) -> float:
        """Mean bits of a character and of the end, 20 for what never occurred."""
        state, total = 0, 0.0
        for i, c in enumerate([*map(letter, string), ""]):
            n = self.count[state].get(c, 0) if state is not None else 0
            if not n:
                return (total + 20.0 * (len(string) + 1 - i)) / (len(string) + 1)
            total += math.log2(sum(self.count[state].values()) * CLASS_SIZE.get(c, 1) / n)
            state = self.next[state].get(c) if c else state
        return total / (len(string) + 1)


def labelled_credentials(docs: DataFrame, most: int = 1500) -> dict[str, list[str]]:
    """Values that the fixed patterns find, by kind: up to ``most`` of each, so that a frequent kind displaces no rare one.

    The values with the smallest hashes are taken, so the same documents give
    the same sample however they are stored.
    """
    def make():
        def run(texts):
            return [[[f"{KINDS[k]}:{ASSIGN.sub(r'\2', text[s:e]) if k == 0 else text[s:e]}" for s, k, e in base_spans(text)] if text else [] for text in texts]]
        return run

    found = rows.map_texts(docs, [], "text", [("found", "array<string>", pa.list_(pa.string()))], make)
    found = found.select(F.explode("found").alias("value")).distinct().persist()
    try:
        sample = {}
        for kind in KINDS[:3]:
            values = found.where(F.startswith("value", F.lit(f"{kind}:"))).orderBy(F.xxhash64("value"), "value").limit(most).collect()
            if values:
                sample[kind] = [row.value.partition(":")[2] for row in values]
        return sample
    finally:
        found.unpersist()


def learn(labelled: dict[str, list[str]], least: int = 20) -> list[Automaton]:
    """One automaton for each kind with at least ``least`` examples."""
    return [Automaton(sorted(values)).merged() for _, values in sorted(labelled.items()) if len(values) >= least]


#: Numbers of characters: letters in either case from 1, all digits 27, then the signs of credentials; 0 for all else.
NUMBERS = bytes(
    ord(c.lower()) - 96 if c.isalpha() else 27 if c.isdigit() else "+/_=-".find(c) + 28 if c in "+/_=-" else 0 for c in map(chr, range(128))
) + bytes(128)
N_NUMBERS = 33


def _numbers(text: str) -> np.ndarray:
    return np.frombuffer(text.encode().translate(NUMBERS), np.uint8).astype(np.int64)


def ordinary_bits(docs: DataFrame) -> np.ndarray:
    """Bits of each character after each other one, from all texts without what the fixed patterns find."""
    def count(batches):
        total = np.zeros(N_NUMBERS**2, np.int64)
        for part in rows.slices(batches):
            for text in part.column(0).to_pylist():
                if text:
                    for start, _, end in reversed(base_spans(text)):
                        text = f"{text[:start]} {text[end:]}"
                    codes = _numbers(f" {text} ")
                    total += np.bincount(codes[:-1] * N_NUMBERS + codes[1:], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])

    counts = np.ones(N_NUMBERS**2)
    for pair, n in docs.select("text").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] += n
    table = counts.reshape(N_NUMBERS, N_NUMBERS)
    bits = np.log2(table.sum(axis=1, keepdims=True) / table)
    bits[:, 27] = PLAIN_BITS  # texts hold numbers of all kinds, which say nothing about words
    return bits


def judge(automata: list[Automaton], ordinary: np.ndarray, most_bits: float = 5.2) -> Callable[[str], bool]:
    """Whether a token is a secret by its format."""
    def fit(shape: str) -> float:
        return min((a.bits(shape) for a in automata), default=PLAIN_BITS)

    known = lru_cache(1 << 16)(fit)  # words share few shapes

    def secret(token: str) -> bool:
        shape = token.translate(SHAPES)
        bits = known(shape) if len(shape) <= 64 else fit(shape)
        if bits > min(most_bits, PLAIN_BITS):
            return False
        codes = _numbers(f" {token} ")
        return float(ordinary[codes[:-1], codes[1:]].sum()) - bits * (len(token) + 1) >= ODDS_BITS

    return secret


def learnt_spans(text: str, base: list[tuple[int, int, int]], secret: Callable[[str], bool]) -> list[tuple[int, int, int]]:
    """Tokens that are secrets by their format, apart from ``base``."""
    found = [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(text) if secret(m[0])]
    return [x for x in found if not any(s < x[2] and x[0] < e for s, _, e in base)]


def find(docs: DataFrame, automata: list[Automaton], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and ``found``: the spans (start, kind, end) in order."""
    ordinary = ordinary_bits(docs)

    def make():
        secret = judge(automata, ordinary)

        def run(texts):
            made = []
            for text in texts:
                base = base_spans(text) if text else []
                spans = sorted(base + learnt_spans(text, base, secret)) if text else []
                made.append([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans])
            return [made]
        return run

    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    return rows.map_texts(docs, keep or ["doc_id"], "text", [("found", "array<struct<start:int,kind:string,end:int>>", kind)], make)


def redact(docs: DataFrame, automata: list[Automaton], mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by ``mark``."""
    columns, ordinary = docs.columns, ordinary_bits(docs)

    def make():
        secret = judge(automata, ordinary)

        def run(texts):
            made = []
            for text in texts:
                if text:
                    base = base_spans(text)
                    parts, at = [], 0
                    for start, _, end in sorted(base + learnt_spans(text, base, secret)):
                        if end > at:
                            parts += [text[at:start], mark] if start >= at else []
                            at = end
                    text = "".join([*parts, text[at:]])
                made.append(text)
            return [made]
        return run

    others = [c for c in columns if c != "text"]
    return rows.map_texts(docs, others, "text", [("text", "string", pa.string())], make).select(*columns)
