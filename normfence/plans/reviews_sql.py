"""Reference SQL for the reviews of models and flags, for checking them against an independent engine.

DuckDB queries over tables registered as views under their own names.
"""

from __future__ import annotations

from normfence.layout import FEATURE_NAMES
from normfence.plans.archive_sql import _CURRENT, _FEATURE_LIST, _NORMAL, _model

_STANDARDIZED = "list_transform(x, lambda v, i: (v - means[i]) / CASE WHEN stddevs[i] = 0 THEN 1 ELSE stddevs[i] END)"
_DISTANCES = "list_transform(centroids, lambda c: list_sum(list_transform(z, lambda v, i: (v - c[i]) * (v - c[i]))))"


def _scored(models: str) -> str:
    """CTEs that score every valid current row under every row of ``models``."""
    return f"""
placed AS (
    SELECT r.conn_id, r.label, {_FEATURE_LIST} AS x, m.* FROM current_rows r CROSS JOIN {models} m WHERE r.valid
),
standardized AS (SELECT *, {_STANDARDIZED} AS z FROM placed),
distances AS (SELECT *, {_DISTANCES} AS d FROM standardized),
scored AS (SELECT *, list_min(d) AS score, list_position(d, list_min(d)) AS nearest FROM distances)"""


EXPLAIN_OUTLIERS_SQL = f"""
WITH {_model("edge_baseline")},{_CURRENT},{_scored("model")},
cells AS (
    SELECT conn_id, score, i, x[i] AS value, z[i] - centroids[nearest][i] AS gap,
           means[i] + centroids[nearest][i] * CASE WHEN stddevs[i] = 0 THEN 1 ELSE stddevs[i] END AS expected
    FROM scored CROSS JOIN range(1, {len(FEATURE_NAMES) + 1}) AS places(i) WHERE score > threshold
)
SELECT conn_id, CAST(row_number() OVER (PARTITION BY conn_id ORDER BY gap * gap DESC, i) AS INTEGER) AS rank,
       CAST(i - 1 AS INTEGER) AS feature_pos, {list(FEATURE_NAMES)}[i] AS name, value, expected, gap * gap / score AS share
FROM cells QUALIFY rank <= 3
"""

VERSION_SWITCH_SQL = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, model_id DESC) AS age
    FROM models WHERE means IS NOT NULL AND stddevs IS NOT NULL QUALIFY age <= 2
),{_CURRENT},{_scored("versions")}
SELECT model_name, conn_id, new.label, old.score AS old_score, new.score AS new_score, new.score > new.threshold AS flagged_now
FROM scored new JOIN scored old USING (model_name, conn_id)
WHERE new.age = 1 AND old.age = 2 AND (new.score > new.threshold) <> (old.score > old.threshold)
"""

_CELLS = f"""{_CURRENT},
valid_rows AS (
    SELECT conn_id, sensor_id, label, {_NORMAL} AS normal, {_FEATURE_LIST} AS x,
           CAST(date_trunc('week', captured_at) AS DATE) AS week
    FROM current_rows WHERE valid
),
cells AS (SELECT *, unnest(x) AS v, generate_subscripts(x, 1) AS i FROM valid_rows)"""

SENSOR_MODELS_SQL = f"""
WITH {_CELLS},
statistics AS (
    SELECT sensor_id, i, avg(v) AS mean, CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS unit
    FROM cells WHERE normal GROUP BY ALL
),
scored AS (
    SELECT conn_id, sensor_id, label, normal, sum(((v - mean) / unit) ** 2) AS score
    FROM cells JOIN statistics USING (sensor_id, i) GROUP BY ALL
),
thresholds AS (
    SELECT sensor_id, list_reverse_sort(list(score))[CAST(ceil(count(*) / 100) AS INTEGER)] AS threshold
    FROM scored WHERE normal GROUP BY ALL
)
SELECT conn_id, sensor_id, label, score, threshold FROM scored JOIN thresholds USING (sensor_id)
WHERE score > threshold + 1e-9 * greatest(1, threshold)
"""

ROLLING_BACKTEST_SQL = f"""
WITH {_CELLS},
weeks AS (SELECT DISTINCT week AS week_start FROM valid_rows),
statistics AS (
    SELECT week_start, i, count(*) AS n_train, avg(v) AS mean, CASE WHEN min(v) = max(v) THEN 1 ELSE stddev_pop(v) END AS unit
    FROM cells JOIN weeks ON week < week_start WHERE normal GROUP BY ALL
),
scored AS (
    SELECT week_start, n_train, conn_id, week, normal, sum(((v - mean) / unit) ** 2) AS score
    FROM cells JOIN statistics USING (i) WHERE week = week_start OR (normal AND week < week_start) GROUP BY ALL
),
thresholds AS (
    SELECT week_start, list_reverse_sort(list(score))[least(2000, count(*))] AS threshold
    FROM scored WHERE week < week_start GROUP BY ALL
)
SELECT week_start, n_train, threshold, count(*) AS n_scored, count_if(NOT normal) AS n_attack,
       count_if(score > threshold) AS n_flagged, count_if(score > threshold AND NOT normal) AS n_true
FROM scored JOIN thresholds USING (week_start) WHERE week = week_start GROUP BY ALL
"""
