"""What the learners do with few, one-sided and very many labels, and what secrets their models tell apart."""

import base64
import random
import time

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import line_quality, secret_scan, toxicity
from ledgerlens.llm.corpus import drawn, labelled_sample, read_table

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("label", [None, 0, 1])
def test_nothing_is_toxic_without_labels_of_both_kinds(spark, label):
    docs = spark.createDataFrame([(i, f"made up text {i}", "en") for i in range(40)] + [(99, None, "en")], DOCS)
    labels = spark.createDataFrame([] if label is None else [(i, label, label) for i in range(40)], LABELS)
    weights = toxicity.fit(labelled_sample(docs, labels, "toxic", 100))
    assert toxicity.without_toxic(docs, weights).count() == 41
    quality = line_quality.score(docs, line_quality.fit(labelled_sample(docs, labels, "quality", 100)))
    assert quality.where("score between 0 and 1").count() == 41


def test_a_small_share_of_many_rows_is_not_empty(spark):
    # As if 20,000 of 50 billion rows were wanted.
    share = 20_000 / 50e9
    n = spark.range(40_000_000).where(drawn(F.col("id"), share)).count()
    assert 4 <= n <= 40
    assert spark.range(100).where(drawn(F.col("id"), 1.0)).count() == 100


@pytest.fixture(scope="module")
def ratio(spark, sf001):
    return secret_scan.train_on(read_table(spark, sf001, "documents"))


def test_ordinary_strings_are_no_secrets(ratio):
    for text in ("src/main/java/org/example/App", "https-www-example-com-path/index", "2024-01-01/2024-12-31/report",
                 "123e4567-e89b-12d3-a456-426614174000", "getUserAccountBalanceFromDatabase", "20240101123456789012345",
                 "one_two_three_four_five_six", "-" * 60, "=" * 40 + "/" * 20, "a/very/long/path/to/some_file-name/without/end"):
        assert not secret_scan.all_spans(f"see {text} here", ratio), text


@pytest.mark.parametrize("kind", ["base62", "base64", "base32"])
def test_random_strings_are_secrets(ratio, kind):
    # Made up for the test.
    rng = random.Random(11)
    found = 0
    for _ in range(400):
        data = rng.randbytes(rng.choice([24, 32]))
        token = {"base62": "".join(rng.choices(secret_scan.ALPHABETS[0], k=32)), "base64": base64.b64encode(data).decode(),
                 "base32": base64.b32encode(data).decode()}[kind]
        found += secret_scan.all_spans(f"see {token} here", ratio) == [(4, 3, 4 + len(token))]
    assert found >= 380


def test_many_secrets_in_one_text(spark):
    text = "token=abcdef123456 somewhere " * 60_000
    start = time.time()
    row = secret_scan.scan(spark.createDataFrame([(1, text, "en")], DOCS),
                           secret_scan.train_on(spark.createDataFrame([(1, text, "en")], DOCS))).first()
    assert row.n_assign == 60_000 and time.time() - start < 60
