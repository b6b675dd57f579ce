"""Every warehouse model against its SQL twin, on the generated tables and on the copy with
NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ledgerlens.jobs import warehouse
from ledgerlens.plans.warehouse import BUILD_LEVELS, Warehouse, build_warehouse
from ledgerlens.sources.readers import load_sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_stored_rebuild_equals_computed_models(spark, source):
    from ledgerlens.plans.warehouse import TABLES, VIEWS, Warehouse
    from tests.compare import rows_of_spark
    computed = warehouse(spark, source)
    stored = Warehouse(spark, computed.sources, store=True, buckets=5)
    for name in VIEWS + TABLES:
        assert rows_of_spark(stored.model(name)) == rows_of_spark(computed.model(name)), name


def test_rebuild_stops_at_a_failing_model(spark, sf0001, monkeypatch):
    """Models of later groups must not start once one has failed."""
    started = []

    def model(self, name):
        started.append(name)
        if name == "cohorts":
            raise RuntimeError("failure made up for this test")
        return spark.range(1)

    monkeypatch.setattr(Warehouse, "model", model)
    with pytest.raises(RuntimeError, match="made up"):
        build_warehouse(spark, load_sources(spark, sf0001))
    assert "cohorts" in started
    assert set(started) <= {name for group in BUILD_LEVELS[:3] for name in group}


def test_quality_tests_read_the_stored_models_and_change_none(spark, sf0001):
    from ledgerlens import jobs
    from ledgerlens.plans.warehouse import TABLES
    jobs.build_warehouse(spark, sf0001)
    before = {name: sorted(spark.table(name).inputFiles()) for name in TABLES}
    # A row without a channel, which only the stored table holds.
    spark.sql("INSERT INTO roi_efficiency (acquisition_channel) VALUES (NULL)")
    before["roi_efficiency"] = sorted(spark.table("roi_efficiency").inputFiles())

    failures = {(r.model, r.test): r.failures for r in jobs.run_quality_tests(spark, sf0001).filter("model = 'roi_efficiency'").collect()}
    nulls = spark.table("roi_efficiency").filter("acquisition_channel IS NULL").count()
    assert failures == {("roi_efficiency", "not_null"): nulls} and nulls > 0
    assert before == {name: sorted(spark.table(name).inputFiles()) for name in TABLES}
    # Another folder's models are computed, as the stored ones say nothing about them.
    other = f"{sf0001}/"
    assert jobs.run_quality_tests(spark, other).filter("model = 'roi_efficiency'").first().failures == nulls - 1


def test_tables_have_a_folder_setting(spark, tmp_path):
    from ledgerlens.sources import sinks
    spark.conf.set("spark.ledgerlens.tables.dir", f"{tmp_path}/kept/")
    try:
        stored = sinks.replace_table(spark.range(3).toDF("k"), "kept_elsewhere")
        assert stored.count() == 3 and all(f"{tmp_path}/kept/kept_elsewhere/" in f for f in stored.inputFiles())
    finally:
        spark.conf.unset("spark.ledgerlens.tables.dir")
