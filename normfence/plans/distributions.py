"""Exact distributions of every feature: how far traffic has drifted, and what each kind of attack looks like.

Rows are first reduced to counts of distinct values, and running totals over those give shares and medians.
A feature with very many distinct values is split into slabs of nearby values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.functions.vectors import array_features, column_features, columns_valid, pack
from normfence.layout import FEATURE_NAMES, NORMAL_LABEL
from normfence.operators.current import current_connections
from normfence.operators.ordering import running_values
from normfence.plans.archive import baseline_rows, is_normal
from normfence.plans.model import OutlierModel
from normfence.plans.observations import valid_first_vectors
from normfence.session import materialize


def monday(day: Column) -> Column:
    """The Monday of the week that a date lies in."""
    return F.date_sub(day, F.weekday(day))


def utc_date(at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(at) / 86400).cast("int"))


def _slab(x: Column) -> Column:
    """A number that never falls as ``x`` grows, about 64 for each factor of e."""
    return F.floor(F.signum(x) * F.log1p(F.abs(x)) * 64)


def _value_counts(rows: DataFrame, keys: Sequence[str], values: str, name: str) -> DataFrame:
    """``keys, feature_pos, x`` and in ``name`` how many rows have the value ``x`` there."""
    cells = rows.select(*keys, F.posexplode(values).alias("feature_pos", "x"))
    return cells.groupBy(*keys, "feature_pos", "x").agg(F.count("*").alias(name))


def feature_drift(
    observations: DataFrame, connections: DataFrame, names: Sequence[str] = FEATURE_NAMES, normal_label: str = NORMAL_LABEL
) -> DataFrame:
    """Per UTC week and feature, how far the stream's normal traffic is from the archive's.

    ``drift`` is the largest difference between the two shares of rows at or below any value. It can only
    be reached at a value seen in that week or just below one, so other values are not compared.
    """
    archived = baseline_rows(connections, names, normal_label).select(pack(column_features(names)).alias("values"))
    base = materialize(_value_counts(archived, [], "values", "n_base"), "baseline-values")
    vectors = valid_first_vectors(observations, len(names), ("label", "captured_at"))
    vectors = vectors.where(is_normal(F.col("label"), normal_label))
    weekly = vectors.select(monday(utc_date(F.col("captured_at"))).alias("week_start"), "features")
    seen = materialize(_value_counts(weekly, ["week_start"], "features", "n_seen"), "weekly-values")

    values = base.unionByName(seen.select("feature_pos", "x", F.lit(0).cast("long").alias("n_base")))
    values = materialize(values.groupBy("feature_pos", "x").agg(F.sum("n_base").alias("n_base")), "all-values")
    order = [F.col("x")]
    shares = running_values(values, ["feature_pos"], _slab(F.col("x")), order, {"base_upto": ("sum", F.col("n_base"))})
    weeks = running_values(seen, ["week_start", "feature_pos"], _slab(F.col("x")), order, {"seen_upto": ("sum", F.col("n_seen"))})
    totals = seen.groupBy("week_start", "feature_pos").agg(F.sum("n_seen").alias("n"))
    base_totals = base.groupBy("feature_pos").agg(F.sum("n_base").alias("base_n"))

    apart = lambda base_rows, seen_rows: F.abs(base_rows / F.col("base_n") - seen_rows / F.col("n"))
    at, below = (
        apart(F.col("base_upto"), F.col("seen_upto")),
        apart(F.col("base_upto") - F.col("n_base"), F.col("seen_upto") - F.col("n_seen")),
    )
    compared = weeks.join(shares, ["feature_pos", "x"]).join(totals, ["week_start", "feature_pos"]).join(base_totals, "feature_pos")
    return compared.groupBy("week_start", "feature_pos").agg(F.max("n").alias("n"), F.max(F.greatest(at, below)).alias("drift")).select(
        "week_start", "feature_pos", F.get(F.lit(list(names)), F.col("feature_pos")).alias("name"), "n", "drift"
    )


def attack_profiles(connections: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """``attack, medians``: the median of every feature over the valid current rows of each attack label.

    Of an even number of values, the lower middle one is the median. Any spelling of "normal" is no attack.
    """
    xs = column_features(names)
    reads = F.translate(F.lower("label"), " .", "")
    current = current_connections(connections, {"label": F.col("label"), "values": F.when(columns_valid(xs), pack(xs))})
    attacks = current.where(F.col("values").isNotNull() & (reads != "normal")).withColumnRenamed("label", "attack")
    keys = ["attack", "feature_pos"]
    counts = materialize(_value_counts(attacks, ["attack"], "values", "n"), "attack-values")
    upto = running_values(counts, keys, _slab(F.col("x")), [F.col("x")], {"upto": ("sum", F.col("n"))})
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    medians = upto.join(totals, keys).where("2 * upto >= total").groupBy(*keys).agg(F.min("x").alias("median"))
    ordered = F.array_sort(F.collect_list(F.struct("feature_pos", "median")))
    return medians.groupBy("attack").agg(F.transform(ordered, lambda m: m["median"]).alias("medians"))


def name_attacks(observations: DataFrame, model: OutlierModel, profiles: DataFrame) -> DataFrame:
    """Each flagged observation with the attack whose profile is nearest in the model's standardized features.

    ``profiles`` holds one row per attack label and must fit on the driver. Without profiles nothing is named.
    """
    known = [(r["attack"], list(r["medians"])) for r in profiles.collect()]
    keep = ["obs_id", "label", "features"]
    vectors = valid_first_vectors(observations, model.width, ("label",))
    scored = model.score_frame(vectors, array_features("features", model.width), F.lit(True), keep)
    flagged = scored.where(model.flag(F.col("score"))).select(*keep)
    if not known:
        return flagged.select("obs_id", "label", F.lit("").alias("attack"), F.lit(0.0).alias("distance")).limit(0)
    units = F.lit([float(s) or 1.0 for s in model.stddevs])
    attacks = F.array(*[F.struct(F.lit(a).alias("attack"), F.lit(m).alias("medians")) for a, m in known])

    def away(attack: Column) -> Column:
        gaps = F.zip_with(F.zip_with("features", attack["medians"], lambda x, m: x - m), units, lambda gap, unit: gap / unit)
        return F.struct(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap).alias("distance"), attack["attack"].alias("attack"))

    nearest = flagged.select("obs_id", "label", F.array_min(F.transform(attacks, away)).alias("nearest"))
    return nearest.select("obs_id", "label", "nearest.attack", "nearest.distance")
