"""Byte-level BPE: texts to token ids by a public vocabulary's ranks, and back.

A text is split by a pattern, and each piece merged on its own: the pair of neighbouring tokens
with the lowest rank first, the leftmost of equals.  A segment tree over the piece's bytes holds
at each byte the rank of the pair that starts there, so that its root names the next merge and a
merge updates three leaves.  Trees of many short pieces are worked on at once, those of long ones each
by itself.  Pieces met before are remembered, within a bound.

A null text counts as empty and has no tokens.  Special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.corpus import in_slices, read_table

#: How texts are split into pieces for this vocabulary.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

MOST_CACHED_PIECES = 100_000
#: Characters of text, and bytes of trees, worked on at once.
GROUP_CHARS, GROUP_BYTES = 500_000, 1 << 18
#: From so many bytes on a piece is merged by itself.
LONG = 1024
#: More than any token id; also the factor that makes one number of a pair.
NO_RANK = 1 << 30


class Vocabulary:
    """Ids by bytes and bytes by id, from the lines of a rank file: base64 of a token, and its rank."""

    def __init__(self, lines: bytes):
        self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines()) if a}
        self.bytes = {i: token for token, i in self.ids.items()}
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        # Straight into an array, as a list of pairs would take up much of a worker's memory.
        made = np.fromiter((x for t, rank in self.ids.items() for k in range(1, len(t)) if t[:k] in self.ids and t[k:] in self.ids
                            for x in (self.ids[t[:k]] * NO_RANK + self.ids[t[k:]], rank)), np.int64).reshape(-1, 2)
        self.pairs, self.ranks = np.ascontiguousarray(made[np.argsort(made[:, 0])].T)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank (which is the id) of the token that two tokens make together, or ``NO_RANK``."""
        if not len(self.pairs):
            return np.full(np.shape(left), NO_RANK)
        pair = left * NO_RANK + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)


def merge(pieces: list[bytes], width: int, vocabulary: Vocabulary) -> list[bytes]:
    """Token ids, as little-endian 32-bit numbers, of pieces of at most ``width`` bytes (a power of 2)."""
    n = len(pieces)
    size = np.array([len(p) for p in pieces])
    places = np.arange(width + 1)
    ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for both ends of a piece
    ids[places < size[:, None]] = vocabulary.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.where(places + 1 < size[:, None], places + 1, width)
    before = np.tile(np.append(width, places[:-1]), (n, 1))

    tree = np.empty((n, 2 * width), np.int64)
    tree[:, width:] = vocabulary.rank(ids[:, :-1], ids[:, 1:]) * NO_RANK + places[:-1]
    level = width
    while level > 1:
        tree[:, level // 2: level] = np.minimum(tree[:, level: 2 * level: 2], tree[:, level + 1: 2 * level: 2])
        level //= 2

    def update(row: np.ndarray, at: np.ndarray, rank: np.ndarray) -> None:
        node = at + width
        tree[row, node] = rank * NO_RANK + at
        while node[0] > 1:
            node = node // 2
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    row = np.arange(n)
    while True:
        best = tree[row, 1]
        more = best < NO_RANK * NO_RANK
        row, best = row[more], best[more]
        if not len(row):
            break
        rank, left = np.divmod(best, NO_RANK)
        right = after[row, left]
        beyond, prior = after[row, right], before[row, left]
        ids[row, left], ids[row, right] = rank, -1
        after[row, left] = beyond
        before[row, beyond] = left
        update(row, right, np.full(len(row), NO_RANK))
        update(row, left, vocabulary.rank(rank, ids[row, beyond]))
        inner = prior < width
        if inner.any():
            update(row[inner], prior[inner], vocabulary.rank(ids[row[inner], prior[inner]], rank[inner]))
    return [x[x >= 0].astype("<u4").tobytes() for x in ids]


def merge_long(data: bytes, vocabulary: Vocabulary) -> bytes:
    """As ``merge``, for one piece of any length: plain lists, as its merges come one after the other."""
    n, ranks, spelt = len(data), vocabulary.ids, vocabulary.bytes
    width, none = 1 << (n - 1).bit_length(), NO_RANK * NO_RANK
    ids, after, before = vocabulary.of_byte[np.frombuffer(data, np.uint8)].tolist(), list(range(1, n + 1)), list(range(-1, n - 1))

    def pair(left: int) -> int:
        """What the leaf of the token at a byte holds: the rank of the pair that starts there, and its place."""
        right = after[left]
        rank = ranks.get(spelt[ids[left]] + spelt[ids[right]]) if right < n else None
        return none if rank is None else rank * NO_RANK + left

    tree = [none] * width + [pair(k) for k in range(n)] + [none] * (width - n)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(at: int, value: int) -> None:
        node = at + width
        tree[node] = value
        while node > 1:
            node //= 2
            a, b = tree[2 * node], tree[2 * node + 1]
            least = a if a < b else b
            if tree[node] == least:
                return
            tree[node] = least

    while tree[1] < none:
        rank, left = divmod(tree[1], NO_RANK)
        right = after[left]
        ids[left], ids[right] = rank, -1
        after[left] = after[right]
        if after[right] < n:
            before[after[right]] = left
        update(right, none)
        update(left, pair(left))
        if before[left] >= 0:
            update(before[left], pair(before[left]))
    return np.array([x for x in ids if x >= 0], "<u4").tobytes()


class Encoder:
    """Encodes and decodes texts, remembering pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def learn(self, pieces: set[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if (whole := self.vocabulary.ids.get(data)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((piece, data))
        for width, found in by_width.items():
            if width >= LONG:
                self.known.update((name, merge_long(data, self.vocabulary)) for name, data in found)
                continue
            step = max(1, GROUP_BYTES // width)
            for at in range(0, len(found), step):
                names, data = zip(*found[at: at + step], strict=True)
                self.known.update(zip(names, merge(list(data), width, self.vocabulary), strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        group, chars = [], 0
        for text in texts:
            group.append(PATTERN.findall(text or ""))
            chars += len(text or "")
            if chars >= GROUP_CHARS:
                yield from self._encode(group)
                group, chars = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > MOST_CACHED_PIECES:
            self.known.clear()
        self.learn(set().union(*group).difference(self.known))
        for pieces in group:
            yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file's bytes; without a path, that of the 50k vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, keep_ids: bool = True) -> DataFrame:
    """Every document's token ids (``ids``, an array, unless not kept), their number and digests.

    ``decoded_sha256`` is the digest of the bytes that the ids decode to, which is the text's own.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(Vocabulary(sent.value))
        for b in batches:
            rows = []
            for ids in encoder.encode(b["text"]):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest(),
                             *([np.frombuffer(ids, "<u4").astype(np.int32)] if keep_ids else [])))
            yield pd.DataFrame({"doc_id": b["doc_id"]}).join(pd.DataFrame(
                rows, index=b.index, columns=["n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(
        in_slices, run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    return encode(read_table(spark, sf_dir, "documents"), read_vocabulary(), keep_ids=False)
