"""Set operations: stacking paired-year columns and distinct unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_years(df: DataFrame, date: str, current: str, prior: str, out: str,
                dates: str = "relabel") -> DataFrame:
    """Turn ``(date, current, prior)`` rows into one ``(date, out)`` series.

    ``dates="relabel"`` stamps the prior value with the same month and day a
    year earlier, as paired-year feeds label it (a 29 February has no such
    day and gives no prior row); ``dates="true"`` uses ``date - 364`` days,
    the weekday-matched date.  Where a current and a prior value land on one
    date the current value wins (a known value before a NULL one, then the
    smaller).  One scan: both rows come from one
    ``inline`` of a two-element array.
    """
    d = F.col(date)
    if dates == "relabel":
        prior_date = F.when(~((F.month(d) == 2) & (F.dayofmonth(d) == 29)), F.add_months(d, -12))
    elif dates == "true":
        prior_date = F.date_sub(d, 364)
    else:
        raise ValueError(f"dates must be 'relabel' or 'true', not {dates!r}")
    pairs = df.select(F.inline(F.array(
        F.struct(d.alias("date"), F.lit(0).alias("priority"), F.col(current).cast("long").alias("v")),
        F.struct(prior_date.alias("date"), F.lit(1).alias("priority"), F.col(prior).cast("long").alias("v")))))
    best = (pairs.where(F.col("date").isNotNull())
            .groupBy("date").agg(F.min(F.struct("priority", F.col("v").isNull().alias("missing"), "v"))
                                 .alias("best")))
    return best.select("date", F.col("best.v").alias(out))


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
