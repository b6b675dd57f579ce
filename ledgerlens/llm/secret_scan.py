"""Finding secrets in whole texts: fixed patterns, and strings that look random.

Fixed patterns find values assigned to names such as ``password``, access keys and long
hexadecimal strings.  What they miss, such as a bare token in running text, is found by two
Markov models over characters, one of random strings and one of ordinary identifiers: a string
is reported when the first explains it better by a clear margin.  Both models are trained from
labelled strings: the values that the patterns find in a corpus and strings drawn at random, against the
corpus's long words.  Strings of fewer than 20 characters are too short to tell by their characters, so a
bare one is not reported.  What stands beside a pattern's match is a string of its own.

Paths, dates and UUIDs are made of short parts.  So each part between separators is judged by itself, if
it has more than 12 characters and not only digits; one random part makes the whole string a secret.

A null text counts as empty.  A repeated row gets the same result as its twin.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import drawn, in_slices, read_table, send_few_rows

#: Documents at most whose strings train the models.
MAX_TRAINING_DOCS = 20_000
#: A reported string scores at least this much in all, and for each of its characters (nats).
MIN_TOTAL, MIN_EACH = 12.0, 0.6

#: Alphabets of the strings drawn at random, and how many of each the models learn from.
ALPHABETS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdef")
MADE_UP = 1_000
#: Transitions that the overall frequencies weigh as much as.
PRIOR = 5.0

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: The code of each character; 0 stands for the start of a string and for all others.
CODE = {c: i + 1 for i, c in enumerate(ALPHABET)}
SIZE = len(ALPHABET) + 1

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: What is judged of a candidate.
PART = re.compile(r"(?![0-9]+(?![A-Za-z0-9]))[A-Za-z0-9]{13,}")
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z][A-Za-z0-9_]{7,}")
KINDS = ("assign", "access", "hex", "random")


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the patterns' matches, in order; kinds are places in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def beside(pattern: re.Pattern, text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of a pattern's matches in what the spans leave of a text."""
    at = 0
    for start, _, end in [*spans, (len(text), 0, len(text))]:
        # Cut out, as a pattern that looks back would still see the span before.
        for m in pattern.finditer(text[at:start]):
            yield at + m.start(), at + m.end()
        at = max(at, end)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``value`` and ``random`` (1 or 0) from texts: the values that patterns find, and long words, alone and joined."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            values, labels = [], []
            for text in b["text"].dropna():
                spans = fixed_spans(text)
                secrets = [text[s:e] if kind else ASSIGN.match(text, s)[2] for s, kind, e in spans]
                plain = {text[s:e] for s, e in beside(IDENTIFIER, text, spans)}
                # Names in code join words by capitals, which running text hardly has.
                joined = "".join(w[:1].upper() + w[1:] for w in sorted(plain))
                values += [*secrets, *plain, joined]
                labels += [1] * len(secrets) + [0] * (len(plain) + 1)
            yield pd.DataFrame({"value": values, "random": np.array(labels, np.int32)})

    return docs.select("text").transform(in_slices, run, "value string, random int")


def codes(value: str) -> list[int]:
    return [0, *(CODE.get(c, 0) for c in value)]


def fit(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character given the one before it, from labelled strings.

    Spark counts the transitions; the driver receives the sums, at most two for each pair
    of characters.
    """
    # All characters without a code are one, as is the start.
    known = F.concat(F.lit(" "), F.regexp_replace("value", f"[^{re.escape(ALPHABET)}]", " "))
    steps = F.regexp_extract_all(known, F.lit("(?=(..))"), F.lit(1))
    pairs = (samples.where("value is not null and random in (0, 1)").select("random", F.explode(steps).alias("pair"))
             .groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")))

    counts, rng = np.zeros((2, SIZE, SIZE)), random.Random(0)
    for alphabet in ALPHABETS:
        for _ in range(MADE_UP):
            at = codes("".join(rng.choices(alphabet, k=32)))
            np.add.at(counts[1], (at[:-1], at[1:]), 1)
    for r in pairs.collect():
        counts[r.random, CODE.get(r.pair[0], 0), CODE.get(r.pair[1], 0)] += r.n
    # After a character that was hardly seen, each one is as likely as it is overall.
    overall = counts.sum(axis=1, keepdims=True) + 0.5
    overall /= overall.sum(axis=2, keepdims=True)
    likely = np.log((counts + PRIOR * overall) / (counts.sum(axis=2, keepdims=True) + PRIOR))
    return likely[1] - likely[0]


def looks_random(value: str, ratio: np.ndarray) -> bool:
    for part in PART.findall(value):
        at = codes(part)
        if ratio[at[:-1], at[1:]].sum() >= max(MIN_TOTAL, MIN_EACH * len(part)):
            return True
    return False


def all_spans(text: str | None, ratio: np.ndarray) -> list[tuple[int, int, int]]:
    """The patterns' spans and those of random-looking strings in the rest of the text."""
    text = text or ""
    fixed = fixed_spans(text)
    more = [(start, 3, end) for start, end in beside(CANDIDATE, text, fixed) if looks_random(text[start:end], ratio)]
    return sorted(fixed + more)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Each document's spans as ``kind:start:end`` (code points), with counts by kind."""
    sent = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            spans = [all_spans(t, sent.value) for t in b["text"]]
            fixed = [listed([s for s in x if s[1] < 3]) for x in spans]
            out = {"doc_id": b["doc_id"]}
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"] = [sum(s[1] == k for s in x) for x in spans]
            yield pd.DataFrame(out | {"base_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in fixed],
                                      "spans": [listed(x) for x in spans]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(
        in_slices, run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def redact(docs: DataFrame, ratio: np.ndarray, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every found secret replaced by ``mark``; all else stays as it is."""
    sent = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def clean(text: str | None) -> str | None:
            kept, at = [], 0
            for start, _, end in all_spans(text, sent.value):
                if start >= at:
                    kept += [text[at:start], mark]
                at = max(at, end)
            return "".join([*kept, text[at:]]) if at else text

        for t in texts:
            yield t.map(clean, na_action="ignore")

    send_few_rows(docs.sparkSession)
    return docs.withColumn("text", F.pandas_udf(run, "string")("text"))


def train_on(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> np.ndarray:
    """Models trained from the strings of about ``max_docs`` documents at most, drawn by id hash."""
    share = max_docs / max(1, docs.count())
    return fit(labelled_strings(docs.where(drawn(F.col("doc_id"), share))))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, as spans."""
    docs = read_table(spark, sf_dir, "documents")
    return scan(docs, train_on(docs))
