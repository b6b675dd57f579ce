"""Watching feeds and figures: shifts between monthly loads, and breaks in the daily KPIs."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import truncate_period
from ledgerlens.sources.readers import Sources

#: Per source, the column that dates a row and the columns compared.
COMPARED = {
    "app_users": ("signup_date", ("country", "acquisition_channel")),
    "app_events": ("event_timestamp", ("event_name", "platform", "device_type")),
    "wallet_txns": ("timestamp", ("currency", "type", "amount", "fee")),
    "marketing_spend": ("date", ("channel", "amount_spent")),
}
#: Numbers are counted in classes that are this much wider than the one before; far below the error allowed.
CLASS_WIDTH = 0.001


# -- loads -----------------------------------------------------------------------------------
def summarise_loads(source: DataFrame, table_name: str) -> DataFrame:
    """Per month and column of one source, how many rows have each value; numbers are put into classes.

    ``value`` holds a text or null, ``class`` a number's class, which rises with the number.  Summaries of
    several files of a month add up.  Rows without a time are in no load.
    """
    time, columns = COMPARED[table_name]
    cells = []
    for c in columns:
        number = source.schema[c].dataType.typeName() != "string"
        x = F.col(c).cast("double")
        # Cents and less are one class around zero.
        size = F.floor(F.log(F.greatest(F.abs(x), F.lit(0.001)) / 0.001) / log(1 + CLASS_WIDTH)).cast("long")
        cells.append(F.struct(F.lit(c).alias("column_name"), F.lit(number).alias("is_number"), F.col(c).isNull().alias("missing"),
                              (F.lit(None).cast("string") if number else F.col(c)).alias("value"),
                              (F.signum(x).cast("long") * size if number else F.lit(None).cast("long")).alias("class")))
    return (source.where(F.col(time).isNotNull())
            .select(truncate_period(time, "month").alias("load_month"), F.explode(F.array(*cells)).alias("cell"))
            .select(F.lit(table_name).alias("table_name"), "load_month", "cell.*")
            .groupBy("table_name", "column_name", "is_number", "load_month", "missing", "value", "class").agg(F.count("*").alias("n")))


def summarise_sources(sources: Sources) -> DataFrame:
    parts = [summarise_loads(df, name) for name, df in sources.as_dict().items() if name in COMPARED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_drift(summaries: DataFrame) -> DataFrame:
    """How far each column's values moved from one month's load to the next, from the loads' summaries alone.

    ``distance`` is 0 for equal shares and 1 for entirely different values: half the sum of the differences
    between the shares of texts, and the largest difference between the shares of numbers up to any bound.
    """
    column = ["table_name", "column_name", "is_number"]
    loads = summaries.groupBy(*column, "load_month").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("nulls"))
    before = loads.select(*column, F.add_months("load_month", 1).alias("load_month"), F.col("rows").alias("rows_before"), F.col("nulls").alias("nulls_before"))
    pairs = loads.join(before, [*column, "load_month"])

    # Each load counts for its own month and against the next one.
    values = summaries.where(~(F.col("is_number") & F.col("missing"))).select(*column, "load_month", "value", "class", "n")
    own = values.join(loads, [*column, "load_month"]).withColumn(
        "share", F.col("n") / F.when(F.col("is_number"), F.col("rows") - F.col("nulls")).otherwise(F.col("rows")))
    both = own.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        *column, F.add_months("load_month", F.col("side")).alias("load_month"), "value", "class",
        F.when(F.col("side") == 0, F.col("share")).otherwise(-F.col("share")).alias("share"))
    change = both.groupBy(*column, "load_month", "value", "class").agg(F.sum("share").alias("change"))
    # The classes of a load are at most some ten thousand, however many rows it has.
    upto = Window.partitionBy(*column, "load_month").orderBy("class").rangeBetween(Window.unboundedPreceding, 0)
    numbers = change.where("is_number").withColumn("moved", F.abs(F.sum("change").over(upto))).groupBy(*column, "load_month").agg(F.max("moved").alias("distance"))
    texts = change.where("not is_number").groupBy(*column, "load_month").agg((F.sum(F.abs("change")) / 2).alias("distance"))
    comparable = ~F.col("is_number") | ((F.col("rows") > F.col("nulls")) & (F.col("rows_before") > F.col("nulls_before")))
    return pairs.join(numbers.unionByName(texts), [*column, "load_month"], "left").select(
        "table_name", "column_name", "load_month", F.col("rows").alias("row_count"), F.col("rows_before").alias("previous_row_count"),
        (F.col("nulls") / F.col("rows")).alias("null_share"), F.when(comparable, F.least("distance", F.lit(1.0))).alias("distance"))


# -- figures ---------------------------------------------------------------------------------
def fit_lines(y: np.ndarray, shortest: int, price: float) -> list[tuple[int, float, float]]:
    """Breaks of a series into straight lines: (first place of a line, value of the one before there, its own value).

    The cheapest split of each beginning of the series is kept.  It costs the squared distances from the
    lines and ``price`` for each break; of equals the one with fewer and earlier breaks is taken.
    """
    y = (y - y.mean()).astype(float)
    n, t = len(y), np.arange(len(y), dtype=float)
    sums = [np.append(0, np.cumsum(v)) for v in (y, y * y, t * y)]
    near = 1e-9 * max(float(y @ y), 1e-300)

    def line(a: int, b: int) -> tuple[float, float]:
        x = t[a:b] - t[a:b].mean()
        slope = float(x @ y[a:b]) / float(x @ x)
        return slope, float(y[a:b].mean()) - slope * t[a:b].mean()

    best: list[tuple[float, tuple[int, ...]] | None] = [None] * (n + 1)
    best[0] = 0.0, ()
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        m = end - start
        sy, syy, sty = (s[end] - s[start] for s in sums)
        middle = (start + end - 1) / 2
        spread = m * (m * m - 1.0) / 12
        cost = np.maximum(syy - sy * sy / m - (sty - middle * sy) ** 2 / spread, 0)
        for a in start:
            if best[a] is None:
                continue
            option = best[a][0] + cost[a] + (price if a else 0), best[a][1] + ((int(a),) if a else ())
            old = best[end]
            if old is None or option[0] < old[0] - near or (option[0] <= old[0] + near and (len(option[1]), option[1]) < (len(old[1]), old[1])):
                best[end] = option
    if best[n] is None:
        return []
    edges, out = [0, *best[n][1], n], []
    for a, b, c in zip(edges, edges[1:], edges[2:], strict=False):
        (s1, i1), (s2, i2) = line(a, b), line(b, c)
        out.append((b, i1 + s1 * b, i2 + s2 * b))
    return out


def kpi_breaks(daily_kpis: DataFrame, shortest: int = 7, weight: float = 5.0,
               metrics: tuple[str, ...] = ("new_signups", "new_activations", "dau", "gmv", "fees", "marketing_spend")) -> DataFrame:
    """The days on which the level or trend of a daily KPI broke, with its value there before and after.

    A series has one value for each day of the calendar, so one task can split it.  The price of a break
    grows with the series' usual change from day to day, so that no break depends on its unit or level.
    """
    series = daily_kpis.select("calendar_day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("x")).select("calendar_day", "x.*")

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("calendar_day")
        y, mean = rows["value"].to_numpy(float), rows["value"].mean()
        price = weight * log(len(y)) * float((np.diff(y) ** 2).mean()) / 2 if len(y) > 1 else 0.0
        found = fit_lines(y, shortest, price)
        return pd.DataFrame({"metric": [rows["metric"].iloc[0]] * len(found), "break_day": [rows["calendar_day"].iloc[k] for k, _, _ in found],
                             "level_before": [a + mean for _, a, _ in found], "level_after": [b + mean for _, _, b in found]}
                            ).astype({"metric": object, "break_day": object})

    return series.groupBy("metric").applyInPandas(split, "metric string, break_day date, level_before double, level_after double")
