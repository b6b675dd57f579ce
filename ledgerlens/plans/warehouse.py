"""The warehouse: four staging views and sixteen models wired in dependency order.

``Warehouse`` exposes every model as a lazily built DataFrame.  In its default mode nothing
is stored and each model is one Catalyst plan over the sources.  With ``store=True`` every
model is written as a catalog table (staging models become views) the first time it is
needed, and later models scan the stored table; this is the full rebuild, which also cuts
each model's lineage so a lost executor never recomputes more than one model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.quality import count_duplicate_keys, count_nulls, count_orphans
from ledgerlens.plans import engagement, finance, marketing, staging
from ledgerlens.sources.readers import Sources
from ledgerlens.sources.sinks import materialize_table, materialize_view

# Stored name of each model, in the order a full rebuild creates them.
VIEWS = ("stg_users", "stg_events", "stg_txns", "stg_marketing")
TABLES = (
    "int_events_pivot", "int_user_activity", "int_user_txn_agg", "int_marketing_daily",
    "user_funnel", "cohorts", "daily_kpis", "marketing_attribution", "user_value",
    "revenue_summary", "customer_ltv", "revenue_trends", "payback_recovery",
    "profitability_dashboard", "channel_performance", "roi_efficiency",
)

# The warehouse's declared data tests: (model, column, test).
NOT_NULL_TESTS = (
    ("stg_users", "user_id"), ("stg_users", "signup_date"), ("stg_events", "event_id"),
    ("stg_events", "user_id"), ("stg_txns", "txn_id"), ("stg_marketing", "date"),
    ("int_events_pivot", "user_id"), ("int_user_activity", "user_id"),
    ("int_user_activity", "event_date"), ("int_user_txn_agg", "user_id"),
    ("int_marketing_daily", "date"), ("int_marketing_daily", "channel"),
    ("channel_performance", "channel"), ("roi_efficiency", "acquisition_channel"),
)
UNIQUE_TESTS = (
    ("stg_users", "user_id"), ("stg_events", "event_id"), ("stg_txns", "txn_id"),
    ("int_events_pivot", "user_id"), ("int_user_txn_agg", "user_id"),
)
RELATIONSHIP_TESTS = (("stg_events", "user_id"), ("stg_txns", "user_id"))

# Models keyed by user: stored bucketed on user_id so that joins among them and per-user
# roll-ups of the daily activity read co-located buckets instead of shuffling.
USER_BUCKETED = ("int_events_pivot", "int_user_activity", "int_user_txn_agg", "user_funnel",
                 "user_value", "revenue_summary", "customer_ltv")


class Warehouse:
    """Every model of the warehouse over one set of sources."""

    def __init__(self, spark: SparkSession, sources: Sources, store: bool = False,
                 buckets: int | None = None):
        self.spark = spark
        self.sources = sources
        self.store = store
        self.buckets = buckets

    def _keep(self, name: str, df: DataFrame, view: bool = False) -> DataFrame:
        if not self.store:
            return df
        if view:
            return materialize_view(df, name)
        if name in USER_BUCKETED:
            return materialize_table(df, name, bucket_by="user_id", buckets=self.buckets)
        return materialize_table(df, name)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def user_profile(self) -> DataFrame:
        """Per user: country, channel and signup date (a date), the user columns of the funnel.

        When models are computed rather than stored, models that need only these columns read
        them here instead of the funnel, so their plans do not scan the event log."""
        if self.store:
            return self.user_funnel.select("user_id", "country", "acquisition_channel", "signup_date")
        return self.stg_users.select("user_id", "country", "acquisition_channel",
                                     F.col("signup_day").alias("signup_date"))

    # staging -------------------------------------------------------------------------
    @cached_property
    def stg_users(self) -> DataFrame:
        return self._keep("stg_users", staging.stage_users(self.sources.users), view=True)

    @cached_property
    def stg_events(self) -> DataFrame:
        return self._keep("stg_events", staging.stage_events(self.sources.events), view=True)

    @cached_property
    def stg_txns(self) -> DataFrame:
        return self._keep("stg_txns", staging.stage_transactions(self.sources.transactions), view=True)

    @cached_property
    def stg_marketing(self) -> DataFrame:
        return self._keep("stg_marketing", staging.stage_spend(self.sources.spend), view=True)

    # intermediate --------------------------------------------------------------------
    @cached_property
    def int_events_pivot(self) -> DataFrame:
        return self._keep("int_events_pivot",
                          engagement.event_milestones(self.stg_users, self.stg_events))

    @cached_property
    def int_user_activity(self) -> DataFrame:
        return self._keep("int_user_activity",
                          engagement.daily_activity(self.stg_users, self.stg_events))

    @cached_property
    def int_user_txn_agg(self) -> DataFrame:
        return self._keep("int_user_txn_agg",
                          finance.user_transactions(self.stg_users, self.stg_txns))

    @cached_property
    def int_marketing_daily(self) -> DataFrame:
        return self._keep("int_marketing_daily", marketing.spend_calendar(self.stg_marketing))

    # marts ---------------------------------------------------------------------------
    @cached_property
    def user_funnel(self) -> DataFrame:
        return self._keep("user_funnel", engagement.user_funnel(self.stg_users, self.int_events_pivot))

    @cached_property
    def cohorts(self) -> DataFrame:
        return self._keep("cohorts", engagement.cohort_retention(self.stg_users, self.int_user_activity))

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return self._keep("daily_kpis", engagement.daily_kpis(
            self.spark, self.user_funnel, self.int_user_activity, self.stg_txns,
            self.int_marketing_daily))

    @cached_property
    def marketing_attribution(self) -> DataFrame:
        return self._keep("marketing_attribution", marketing.marketing_attribution(
            self.int_marketing_daily, self.user_funnel))

    @cached_property
    def user_value(self) -> DataFrame:
        return self._keep("user_value", engagement.user_value(
            self.int_user_activity, self.user_funnel, self.int_user_txn_agg))

    @cached_property
    def revenue_summary(self) -> DataFrame:
        return self._keep("revenue_summary", finance.revenue_summary(self.user_profile, self.int_user_txn_agg))

    @cached_property
    def customer_ltv(self) -> DataFrame:
        return self._keep("customer_ltv", finance.customer_ltv(
            self.revenue_summary, self.stg_txns, signups=self.user_profile))

    @cached_property
    def revenue_trends(self) -> DataFrame:
        return self._keep("revenue_trends", finance.revenue_trends(self.spark, self.revenue_summary))

    @cached_property
    def payback_recovery(self) -> DataFrame:
        return self._keep("payback_recovery", marketing.payback_recovery(
            self.customer_ltv, self.marketing_attribution))

    @cached_property
    def profitability_dashboard(self) -> DataFrame:
        return self._keep("profitability_dashboard", finance.profitability_dashboard(
            self.spark, self.revenue_trends, self.marketing_attribution))

    @cached_property
    def channel_performance(self) -> DataFrame:
        return self._keep("channel_performance", marketing.channel_performance(
            self.marketing_attribution, self.revenue_summary))

    @cached_property
    def roi_efficiency(self) -> DataFrame:
        return self._keep("roi_efficiency", marketing.roi_efficiency(
            self.customer_ltv, self.marketing_attribution))


def quality_report(spark: SparkSession, models: Warehouse | dict[str, DataFrame]) -> DataFrame:
    """Run the 21 declared data tests and report every test with its failure count.

    NULL tests on one model share a single scan; unique tests group by the key; relationship
    tests are anti-joins against the users.  Only 21 counts reach the driver, and every test
    is reported, passing or not.
    """
    get = models.model if isinstance(models, Warehouse) else models.__getitem__
    parts = []
    by_model: dict[str, list[str]] = {}
    for model, col in NOT_NULL_TESTS:
        by_model.setdefault(model, []).append(col)
    for model, cols in by_model.items():
        counts = count_nulls(get(model), cols)
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                     F.lit("not_null").alias("test"), F.col(c).cast("long").alias("failures"))
            for c in cols])).alias("r")).select("r.*"))
    for model, col in UNIQUE_TESTS:
        parts.append(count_duplicate_keys(get(model), col).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            F.lit("unique").alias("test"), F.col("failures").cast("long")))
    for model, col in RELATIONSHIP_TESTS:
        parts.append(count_orphans(get(model), col, get("stg_users"), "user_id").select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            F.lit("relationships").alias("test"), F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# Models grouped by dependency depth: every model depends only on models of earlier groups,
# so the models of one group can be written at the same time.
BUILD_LEVELS = (
    VIEWS,
    ("int_events_pivot", "int_user_activity", "int_user_txn_agg", "int_marketing_daily"),
    ("user_funnel", "cohorts"),
    ("daily_kpis", "marketing_attribution", "user_value", "revenue_summary"),
    ("customer_ltv", "revenue_trends", "channel_performance"),
    ("payback_recovery", "profitability_dashboard", "roi_efficiency"),
)


#: Table property that names the folder whose sources a stored model was built from.
MADE_FROM = "made_from"


def current_models(spark: SparkSession, sources: Sources, source_dir: str) -> dict[str, DataFrame]:
    """Every model that has data tests: as the last rebuild from ``source_dir`` stored it, else computed on demand.

    Nothing is stored, and tables built from another folder are left alone.
    """
    computed = Warehouse(spark, sources)

    def stored(name: str) -> bool:
        if name not in TABLES or not spark.catalog.tableExists(name):
            return False
        found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        return found.get(MADE_FROM) == source_dir

    tested = {m for m, *_ in NOT_NULL_TESTS + UNIQUE_TESTS + RELATIONSHIP_TESTS}
    return {m: spark.table(m) if stored(m) else computed.model(m) for m in sorted(tested)}


def build_warehouse(spark: SparkSession, sources: Sources, parallel: int = 4, source_dir: str | None = None) -> DataFrame:
    """Full rebuild: staging views, then the sixteen models as tables in dependency order,
    then the declared tests.

    The models of one dependency group are submitted as concurrent Spark jobs (up to
    ``parallel``), which keeps the cluster busy while small models write.  A failing model
    raises once its group finishes and no later group starts.  The result lists every model
    with its row count; the test results are stored as the ``quality_test_results`` table.
    With ``source_dir`` the tables remember where their sources came from.
    """
    from concurrent.futures import ThreadPoolExecutor

    wh = Warehouse(spark, sources, store=True)
    counts: dict[str, int] = {}

    def build(name: str) -> tuple[str, int]:
        return name, wh.model(name).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for level in BUILD_LEVELS:
            for name, n in pool.map(build, level):
                counts[name] = n
    if source_dir:
        for name in TABLES:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{MADE_FROM}' = :folder)", {"folder": source_dir})
    materialize_table(quality_report(spark, wh), "quality_test_results")
    return spark.createDataFrame([(m, counts[m]) for m in VIEWS + TABLES], "model string, row_count bigint")
