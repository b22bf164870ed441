"""How many distinct sensors, services and traffic patterns any period saw, from small stored summaries of each day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normfence.layout import FEATURE_NAMES
from normfence.plans.distributions import monday, utc_date

# Logarithm of the hashes a summary keeps: counts are exact up to 16,384 values and about 1% off beyond.
_LOG_SIZE = 14


def daily_summaries(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """``day, item, summary``: one sketch of the distinct values per UTC day and item.

    Items are ``sensor``, ``service`` (as recorded; null is none) and ``pattern`` (all features together,
    nulls included). Repeated rows change nothing, and days can be summarized one at a time.
    """
    missing = F.concat(*[F.when(F.col(n).isNull(), "1").otherwise("0") for n in names])
    values = {
        "sensor": F.xxhash64("sensor_id"),
        "service": F.when(F.col("service").isNotNull(), F.xxhash64("service")),
        "pattern": F.xxhash64(missing, *names),
    }
    cells = F.array(*[F.struct(F.lit(item).alias("item"), value.alias("value")) for item, value in values.items()])
    cells = connections.select(utc_date(F.col("captured_at")).alias("day"), F.inline(cells))
    return cells.groupBy("day", "item").agg(F.theta_sketch_agg("value", _LOG_SIZE).alias("summary"))


def distinct_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``item, n_distinct`` over the days from ``first`` to ``last``, both included."""
    period = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return period.groupBy("item").agg(F.theta_sketch_estimate(F.theta_union_agg("summary", _LOG_SIZE)).alias("n_distinct"))


def weekly_reach(summaries: DataFrame) -> DataFrame:
    """Per week and item: distinct values, those that the week before lacks, and those only it had."""
    weeks = summaries.groupBy(monday(F.col("day")).alias("week_start"), "item").agg(
        F.theta_union_agg("summary", _LOG_SIZE).alias("now")
    )
    earlier = weeks.select(F.date_add("week_start", 7).alias("week_start"), "item", F.col("now").alias("before"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))
    both = weeks.join(earlier, ["week_start", "item"], "left")
    return both.select(
        "week_start",
        "item",
        count("now").alias("n_distinct"),
        F.when(F.col("before").isNull(), count("now")).otherwise(count(F.theta_difference("now", "before"))).alias("n_new"),
        F.when(F.col("before").isNull(), 0).otherwise(count(F.theta_difference("before", "now"))).alias("n_gone"),
    )
