"""Removing text that an earlier document already holds, byte for byte.

Any 50 bytes that also start in a document with a smaller id go.  Texts are sorted as a multi-document
suffix array is built column by column: every stretch of text gains one symbol at its front in each
round, and the order of all stretches and the lengths of their neighbours' common prefixes follow from
those of the round before.  Neighbours that share 50 bytes or more hold the same window.

Spark brings together what has to be compared.  Each window of 50 bytes has an anchor, the one of its
16-byte strings with the smallest hash, so equal windows have equal anchors, and a window whose anchor
only one document has is in no other.  The other windows are sent as stretches of text, one for each run
of windows with the same anchor, dealt out by anchor, and sorted in batches.

Texts count as UTF-8 bytes; null and empty ones have none.  A document without an id has no place
in the order: it loses nothing and nothing is removed because of it.  Rows that share an id don't rule out
each other's text.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import in_slices, read_table

WINDOW, GRAM = 50, 16
#: Bytes before and after an anchor's start that its windows can reach.
LEFT = WINDOW - GRAM
COLUMNS = LEFT + WINDOW
#: Bytes of text hashed at once; a place among them fits in ``PLACE`` bits.
PIECE, PLACE = 1 << 19, 20
#: Bits of an anchor's hash that are sent, and those of them that tell apart the anchors of one document; equal ones only lead to more text being compared.
NAME, SHORT = np.uint64((1 << 48) - 1), (1 << 31) - 1
#: Stretches sorted at once.
BATCH = 60_000

LEADS = [bytes([n]) for n in range(LEFT + 1)]
ODD = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_HASHES = mix(np.arange(1, 257).astype(np.uint64) * ODD)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes (a power of 2) from each place on."""
    h, n = BYTE_HASHES[data], 1
    while n < GRAM:
        h = h[:-n] * np.uint64(pow(BASE, n, 1 << 64)) + h[n:]
        n *= 2
    return mix(h)


def anchors(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each window's anchor, the leftmost of equals."""
    places = np.uint64((1 << PLACE) - 1)
    least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    n, width = 1, LEFT + 1
    while 2 * n <= width:
        least = np.minimum(least[:-n], least[n:])
        n *= 2
    return (np.minimum(least[: len(least) - width + n], least[width - n:]) & places).astype(np.int64)


class Piece:
    """Neighbouring texts, or a part of a long one, with the runs of windows that share an anchor.

    ``first`` and ``last`` are the first and last window of each run, ``anchor`` its anchor's place,
    ``name`` the anchor's hash and ``own`` the text's place in the frame.
    """

    def __init__(self, parts: list[tuple[int, int, bytes]]):
        self.data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
        sizes = np.array([len(p[2]) for p in parts])
        self.hashes = gram_hashes(self.data)
        at = anchors(self.data, self.hashes)
        ends = np.cumsum(sizes)
        starts = np.zeros(len(at) + 1, bool)
        starts[0] = True
        starts[1:-1] = at[1:] != at[:-1]
        starts[np.minimum(ends[:-1], len(at))] = True
        # Windows that reach into the next text are none.
        stops = np.maximum(ends - WINDOW + 1, ends - sizes)
        starts[np.minimum(stops, len(at))] = True
        self.first = np.flatnonzero(starts[:-1])
        self.last = np.append(self.first[1:], len(at)) - 1
        part = np.searchsorted(ends, self.first, "right")
        real = self.first < stops[part]
        self.first, self.last, part = self.first[real], self.last[real], part[real]
        self.anchor = at[self.first]
        self.name = (self.hashes[self.anchor] & NAME).astype(np.int64)
        self.own = np.array([p[0] for p in parts])[part]
        #: What a place here is in its own text.
        self.shift = (np.array([p[1] for p in parts]) - (ends - sizes))[part]


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's bytes, compressed (``data``), as they are shuffled whole."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor().compress
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "data": [pack((t or "").encode()) for t in b["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(in_slices, run, f"doc_id {kind}, data binary")


def pieces(b: pd.DataFrame) -> Iterator[Piece]:
    """The texts with a window, in pieces; each window lies in one piece.

    Texts of no place in the order, and copies, which are known to go, take no part.
    """
    unpack, group, size = zstandard.ZstdDecompressor().decompress, [], 0
    for i, (known, data, copied) in enumerate(zip(b["doc_id"].notna(), b["data"], b["copied"], strict=True)):
        data = unpack(data) if known else b""
        if copied is not None and zlib.crc32(data) in copied:
            continue
        for at in range(0, len(data) - WINDOW + 1, PIECE):
            part = data[at: at + PIECE + WINDOW - 1]
            if size + len(part) > PIECE + WINDOW and group:
                yield Piece(group)
                group, size = [], 0
            group.append((i, at, part))
            size += len(part)
    if group:
        yield Piece(group)


def later_copies(docs: DataFrame) -> DataFrame:
    """For each ``doc_id`` with a text that an earlier document has as a whole, the checksums of such texts (``copied``)."""
    digests = (docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW))
               .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.crc32(F.col("text").cast("binary")).alias("sum")))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (digests.join(first.select("digest", "first"), "digest").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("sum").alias("copied")))


def anchor_names(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``name`` of the anchors in each document, once for each piece of text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids = b["doc_id"].to_numpy()
            for p in pieces(b):
                once = np.unique(p.name * len(b) + p.own, return_index=True)[1]
                yield pd.DataFrame({"doc_id": ids[p.own[once]], "name": p.name[once]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.transform(in_slices, run, f"doc_id {kind}, name long")


def stretches(docs: DataFrame) -> DataFrame:
    """The text of each run of windows whose anchor several documents have.

    ``place`` is the anchor's place in its text, below a checksum of the text that tells rows of one id
    apart.  The first byte of ``data`` is the number of bytes before the anchor.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for b in batches:
            b = b[b["shared"].notna()]
            if not len(b):
                continue
            ids, shared = b["doc_id"].to_numpy(), np.unique(np.concatenate(b["shared"].tolist()))
            sums = np.array([zlib.crc32(unpack(x)) for x in b["data"]], np.int64)
            for p in pieces(b):
                kept = np.flatnonzero(np.isin(p.name & SHORT, shared))
                data, own = p.data.tobytes(), p.own[kept]
                first, last, anchor = p.first[kept], p.last[kept], p.anchor[kept]
                yield pd.DataFrame({
                    "name": p.name[kept], "doc_id": ids[own], "place": (sums[own] << 31) + anchor + p.shift[kept],
                    "data": [LEADS[a - s] + data[s: e + WINDOW] for s, e, a in zip(*map(np.ndarray.tolist, (first, last, anchor)), strict=True)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.transform(in_slices, run, f"name long, doc_id {kind}, place long, data binary")


def held_earlier(data: list[bytes], doc: np.ndarray) -> np.ndarray:
    """For each stretch, a number whose bit c is set if its window c columns from the left is in an earlier document.

    Stretches are lined up at their anchors.  Rounds go through the columns from the right.
    """
    m = len(data)
    size = np.array([len(x) - 1 for x in data])
    start = LEFT - np.array([x[0] for x in data])
    # The byte before each stretch takes a column that none of its windows reaches.
    columns = np.zeros((m, COLUMNS + 1), np.uint8)
    places = np.arange(-1, COLUMNS)
    columns[(places >= start[:, None] - 1) & (places < (start + size)[:, None])] = np.frombuffer(b"".join(data), np.uint8)
    columns = np.ascontiguousarray(columns.T[1:])
    order, common, found = np.arange(m), np.zeros(m + 1, np.int64), np.zeros(m, np.int64)
    for c in range(COLUMNS - 1, -1, -1):
        symbols = columns[c][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        # Two stretches that become neighbours share what all those between them shared.
        between = np.minimum.reduceat(common, np.column_stack([moved[:-1] + 1, moved[1:] + 1]).ravel())[::2] if m > 1 else common[:0]
        same = symbols[1:] == symbols[:-1]
        order = order[moved]
        common = np.concatenate([[0], np.where(same, np.minimum(between + 1, WINDOW), 0), [0]])
        if c <= LEFT:
            real = ((start <= c) & (start + size >= c + WINDOW))[order]
            heads = np.flatnonzero(common[:-1] < WINDOW)
            least = np.minimum.reduceat(np.where(real, doc[order], m), heads)
            later = real & (np.repeat(least, np.diff(np.append(heads, m))) < doc[order])
            found[order[later]] |= 1 << c
    return found


def earlier_windows(around: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` and ``windows`` (see ``held_earlier``) of the stretches with such windows."""
    parts = int(around.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(group: list[pd.DataFrame]) -> pd.DataFrame:
        b = pd.concat(group)
        rank = np.unique(b["doc_id"].to_numpy(), return_inverse=True)[1]
        found = held_earlier(b["data"].tolist(), rank)
        return b[["doc_id", "place"]].assign(windows=found)[found != 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, size = [], 0
        for b in batches:
            # Copies of a stretch stand together, the earliest first, which holds all windows of the others.
            again = ((b["data"] == b["data"].shift()) & (b["name"] == b["name"].shift())).to_numpy()
            copy = again & (b["doc_id"] > b["doc_id"].where(~again).ffill()).to_numpy()
            if copy.any():
                full = [((1 << len(x) - WINDOW) - 1) << LEFT - x[0] for x in b["data"][copy]]
                yield b[["doc_id", "place"]][copy].assign(windows=np.array(full, np.int64))
                b = b[~copy]
            # The last anchor's stretches may go on in the next frame.
            whole = int(np.searchsorted(b["name"].to_numpy(), b["name"].iloc[-1])) if len(b) else 0
            if size + whole >= BATCH and whole:
                yield compare([*group, b[:whole]])
                group, size, b = [], 0, b[whole:]
            group.append(b)
            size += len(b)
        if size:
            yield compare(group)

    kind = around.schema["doc_id"].dataType.simpleString()
    return (around.repartition(parts, "name").sortWithinPartitions("name", "data", "doc_id")
            .mapInPandas(run, f"doc_id {kind}, place long, windows long"))


def remove_earlier_text(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and, unless not kept, the remaining bytes (``data``)."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All uses of this share one shuffle of the texts, as long as none drops rows by their id.
    texts = packed(docs).repartition(parts, "doc_id").join(later_copies(docs), "doc_id", "left")
    same = Window.partitionBy("name")
    shared = (anchor_names(texts).select("doc_id", "name", F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last"))
              .where("first < last").groupBy("doc_id").agg(F.collect_set(F.col("name").bitwiseAND(SHORT).cast("int")).alias("shared")))
    found = (earlier_windows(stretches(texts.join(shared, "doc_id", "left")))
             .groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list("windows").alias("windows")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for b in batches:
            out = []
            for data, copied, places, windows in zip(b["data"], b["copied"], b["places"], b["windows"], strict=True):
                data = np.frombuffer(unpack(data), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if copied is not None and zlib.crc32(data) in copied:
                    edges[0] = 1
                if places is not None:
                    mine = places >> 31 == zlib.crc32(data)
                    at, windows = (places[mine] & (1 << 31) - 1) - LEFT, windows[mine]
                    for c in range(LEFT + 1):
                        starts = at[windows >> c & 1 == 1] + c
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + WINDOW, -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = data[~gone].tobytes()
                n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), *[kept] * keep_text))
            yield pd.DataFrame({"doc_id": b["doc_id"]}).join(pd.DataFrame(
                out, index=b.index, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", *["data"] * keep_text]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(found, "doc_id", "left").transform(
        in_slices, run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", data binary" * keep_text))


def new_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of the bytes that each document keeps when text of earlier documents goes."""
    return remove_earlier_text(read_table(spark, sf_dir, "documents"), keep_text=False)
