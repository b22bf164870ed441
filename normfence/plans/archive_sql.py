"""Reference SQL for the archive jobs, for checking them against an independent engine.

Each constant is a DuckDB query over tables registered as views under their own
names (``connections``, ``models``, ``feature_specs``). They state what the
Spark jobs in ``archive.py`` compute, in the plainest form: a window picks the
current row, list functions do the vector arithmetic.
"""

from __future__ import annotations

from normfence.layout import FEATURE_NAMES, NORMAL_LABEL

_FEATURES = FEATURE_NAMES
_WIDTH = len(_FEATURES)
_VALID = "coalesce(" + " AND ".join(f"isfinite({c})" for c in _FEATURES) + ", false)"
_FEATURE_LIST = "[" + ", ".join(_FEATURES) + "]"
_NORMAL = f"coalesce(label = '{NORMAL_LABEL}', false)"

_CURRENT = f"""
current_rows AS (
    SELECT *, {_VALID} AS valid
    FROM connections
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at DESC) = 1
)"""


def _model(name: str) -> str:
    return f"""
model AS (
    SELECT * FROM models WHERE model_name = '{name}'
    ORDER BY trained_at DESC, model_id DESC LIMIT 1
)"""


def _z(j: int, col: str, means: str = "m.means", sds: str = "m.stddevs") -> str:
    return f"(({col} - {means}[{j + 1}]) / CASE WHEN {sds}[{j + 1}] = 0 THEN 1 ELSE {sds}[{j + 1}] END)"


_Z_COLUMNS = ", ".join(f"{_z(j, c)} AS z{j}" for j, c in enumerate(_FEATURES))
_DIST = " + ".join(f"(z{j} - c[{j + 1}]) * (z{j} - c[{j + 1}])" for j in range(_WIDTH))


def _scored(name: str) -> str:
    """CTEs ``model``, ``current_rows`` and ``scored`` (valid current rows with cluster and score)."""
    return f"""WITH {_model(name)},{_CURRENT},
standardized AS (
    SELECT r.conn_id, r.sensor_id, r.label, r.protocol_type, r.service, r.captured_at, {_Z_COLUMNS}, m.centroids, m.threshold, m.model_id
    FROM current_rows r CROSS JOIN model m WHERE r.valid
),
distances AS (
    SELECT *, list_transform(centroids, lambda c: {_DIST}) AS d FROM standardized
),
scored AS (
    SELECT conn_id, sensor_id, label, protocol_type, service, captured_at, list_min(d) AS score,
           CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS cluster,
           list_min(d) > threshold AS flagged, threshold, model_id
    FROM distances
)"""


CURRENT_CONNECTIONS_SQL = f"WITH {_CURRENT} SELECT * EXCLUDE (valid) FROM current_rows"

DROP_CATEGORICALS_SQL = "SELECT * EXCLUDE (protocol_type, service, flag) FROM connections"

ASSEMBLE_FEATURES_SQL = f"SELECT conn_id, ingested_at, CAST({_FEATURE_LIST} AS DOUBLE[]) AS features, label FROM connections"

SELECT_BASELINE_SQL = f"""WITH {_CURRENT}
SELECT conn_id, CAST({_FEATURE_LIST} AS DOUBLE[]) AS features FROM current_rows WHERE valid AND {_NORMAL}"""

PREVIEW_SQL = f"""WITH {_CURRENT}
SELECT conn_id, CAST({_FEATURE_LIST} AS DOUBLE[]) AS features, label FROM current_rows ORDER BY conn_id LIMIT 5"""

RECORD_COUNT_SQL = f"""WITH {_CURRENT}
SELECT (SELECT count(*) FROM connections) AS n_rows,
       count(*) AS n_connections,
       count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE valid AND {_NORMAL}) AS n_baseline
FROM current_rows"""


def _long(select_per_feature: str, source: str) -> str:
    parts = [
        f"SELECT {j} AS feature_pos, '{c}' AS name, {select_per_feature.format(c=c)} FROM {source}"
        for j, c in enumerate(_FEATURES)
    ]
    return "\nUNION ALL\n".join(parts)


_BASELINE = f"""WITH {_CURRENT}, baseline AS (SELECT * FROM current_rows WHERE valid AND {_NORMAL})\n"""

FEATURE_SUMS_SQL = _BASELINE + _long("CAST(sum({c}) AS DOUBLE) AS value", "baseline")
FEATURE_SUM_SQUARES_SQL = _BASELINE + _long("CAST(sum({c} * {c}) AS DOUBLE) AS value", "baseline")
FEATURE_MEANS_SQL = _BASELINE + _long("avg({c}) AS value", "baseline")
FEATURE_STDDEVS_SQL = _BASELINE + _long("stddev_pop({c}) AS value", "baseline")

FEATURE_PROFILE_SQL = f"WITH {_CURRENT}\n" + _long(
    "count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    "count(*) FILTER (WHERE isnan({c})) AS n_nan, "
    "count(*) FILTER (WHERE isinf({c})) AS n_inf, "
    "count(*) FILTER (WHERE {c} = 0) AS n_zero, "
    "count(*) FILTER (WHERE isfinite({c})) AS n_finite, "
    "min({c}) FILTER (WHERE isfinite({c})) AS min_value, "
    "max({c}) FILTER (WHERE isfinite({c})) AS max_value, "
    "avg({c}) FILTER (WHERE isfinite({c})) AS mean_value, "
    "stddev_pop({c}) FILTER (WHERE isfinite({c})) AS stddev_value",
    "current_rows",
)

_EDGE = "edge_baseline"
_SEGMENTED = "dc_segmented"

FILTER_OUTLIERS_SQL = _scored(_EDGE) + "\nSELECT conn_id, label, score FROM scored WHERE flagged"

FILTER_TRUE_OUTLIERS_SQL = _scored(_EDGE) + f"\nSELECT conn_id, label, score FROM scored WHERE flagged AND NOT {_NORMAL}"

OUTLIER_COUNTS_SQL = _scored(_EDGE) + f"""
SELECT count(*) AS n_scored, count(*) FILTER (WHERE flagged) AS n_flagged,
       count(*) FILTER (WHERE flagged AND NOT {_NORMAL}) AS n_true
FROM scored"""

SCORE_WITH_STORED_MODEL_SQL = _scored(_EDGE) + """
SELECT r.conn_id, r.label, s.cluster, s.score, s.flagged AS is_outlier
FROM current_rows r LEFT JOIN scored s USING (conn_id)"""

DETECTION_SUMMARY_SQL = _scored(_EDGE) + f""",
counts AS (
    SELECT count(*) AS n_scored,
           count(*) FILTER (WHERE NOT {_NORMAL}) AS n_attack,
           count(*) FILTER (WHERE flagged) AS n_flagged,
           count(*) FILTER (WHERE flagged AND NOT {_NORMAL}) AS true_pos,
           count(*) FILTER (WHERE flagged AND {_NORMAL}) AS false_pos,
           count(*) FILTER (WHERE NOT flagged AND NOT {_NORMAL}) AS false_neg
    FROM scored
)
SELECT *, CASE WHEN n_flagged > 0 THEN true_pos / n_flagged END AS precision,
          CASE WHEN n_attack > 0 THEN true_pos / n_attack END AS recall
FROM counts"""

DETECTION_BY_LABEL_SQL = _scored(_EDGE) + """
SELECT label, count(*) AS n, count(*) FILTER (WHERE flagged) AS n_flagged,
       count(*) FILTER (WHERE flagged) / count(*) AS flagged_share
FROM scored GROUP BY label"""

OUTLIERS_BY_SENSOR_SQL = _scored(_EDGE) + f"""
SELECT sensor_id, count(*) AS n_scored, count(*) FILTER (WHERE flagged) AS n_flagged,
       count(*) FILTER (WHERE flagged AND NOT {_NORMAL}) AS n_true
FROM scored GROUP BY sensor_id"""

FARTHEST_ROWS_SQL = _scored(_EDGE) + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, conn_id) AS INTEGER) AS rank, conn_id, label, score
FROM scored ORDER BY score DESC, conn_id LIMIT 100"""

_BASELINE_SCORES = f""",
baseline_scores AS (SELECT score FROM scored WHERE {_NORMAL}),
ranked AS (SELECT score, row_number() OVER (ORDER BY score DESC) AS r FROM baseline_scores)"""

TOP_N_THRESHOLD_SQL = _scored(_EDGE) + _BASELINE_SCORES + """
SELECT (SELECT count(*) FROM baseline_scores) AS n_baseline,
       (SELECT top_n FROM model) AS top_n,
       (SELECT min(score) FROM ranked WHERE r <= (SELECT top_n FROM model)) AS threshold"""

THRESHOLD_SWEEP_SQL = _scored(_EDGE) + _BASELINE_SCORES + """,
ranks AS (SELECT unnest([1, 10, 100, 500, 1000, 2000, 5000]) AS top_n),
thresholds AS (
    SELECT k.top_n, (SELECT min(score) FROM ranked WHERE r <= k.top_n) AS threshold FROM ranks k
)
SELECT CAST(t.top_n AS INTEGER) AS top_n, t.threshold,
       (SELECT count(*) FROM scored s WHERE s.score > t.threshold) AS n_flagged
FROM thresholds t"""

CLUSTER_LABEL_COUNTS_SQL = _scored(_SEGMENTED) + "\nSELECT cluster, label, count(*) AS n FROM scored GROUP BY cluster, label"

CLUSTER_REPORT_SQL = _scored(_SEGMENTED) + """,
counts AS (SELECT cluster, label, count(*) AS n FROM scored GROUP BY cluster, label)
SELECT CAST(row_number() OVER (ORDER BY cluster, label NULLS FIRST) AS INTEGER) AS line_no,
       lpad(CAST(cluster AS VARCHAR), CAST(greatest(1, length(CAST(cluster AS VARCHAR))) AS INTEGER), ' ')
       || lpad(coalesce(label, 'null'), CAST(greatest(18, length(coalesce(label, 'null'))) AS INTEGER), ' ')
       || lpad(CAST(n AS VARCHAR), CAST(greatest(8, length(CAST(n AS VARCHAR))) AS INTEGER), ' ') AS line
FROM counts"""

# Fitting on the archive's own baseline: statistics, centroid (mean of z), scores and the threshold.
_FIT = f"""WITH {_CURRENT},
baseline AS (SELECT * FROM current_rows WHERE valid AND {_NORMAL}),
stats AS (
    SELECT count(*) AS n,
           [{", ".join(f"avg({c})" for c in _FEATURES)}] AS means,
           [{", ".join(f"stddev_pop({c})" for c in _FEATURES)}] AS stddevs
    FROM baseline
),
z AS (SELECT b.conn_id, b.label, {", ".join(f"{_z(j, 'b.' + c, 's.means', 's.stddevs')} AS z{j}" for j, c in enumerate(_FEATURES))}
      FROM baseline b CROSS JOIN stats s),
centroid AS (SELECT [{", ".join(f"avg(z{j})" for j in range(_WIDTH))}] AS c FROM z),
baseline_scores AS (SELECT {_DIST} AS score FROM z CROSS JOIN centroid),
threshold AS (
    SELECT min(score) AS threshold FROM (SELECT score FROM baseline_scores ORDER BY score DESC LIMIT 2000)
)"""

FIT_MODEL_SQL = _FIT + f"""
SELECT [{", ".join(f"'{c}'" for c in _FEATURES)}] AS feature_names, s.n AS n_rows, s.means, s.stddevs,
       [c.c] AS centroids, 2000 AS top_n, t.threshold
FROM stats s CROSS JOIN centroid c CROSS JOIN threshold t"""

_ALL_SCORED = f""",
all_z AS (SELECT r.conn_id, r.label, {", ".join(f"{_z(j, 'r.' + c, 's.means', 's.stddevs')} AS z{j}" for j, c in enumerate(_FEATURES))}
          FROM current_rows r CROSS JOIN stats s WHERE r.valid),
all_scored AS (SELECT conn_id, label, {_DIST} AS score FROM all_z CROSS JOIN centroid)"""

FIT_AND_DETECT_SQL = _FIT + _ALL_SCORED + """
SELECT a.conn_id, a.label, a.score, t.threshold FROM all_scored a CROSS JOIN threshold t WHERE a.score > t.threshold"""

BATCH_EVALUATION_SQL = _FIT + _ALL_SCORED + f"""
SELECT count(*) AS n_scored,
       count(*) FILTER (WHERE a.score > t.threshold) AS n_flagged,
       count(*) FILTER (WHERE a.score > t.threshold AND NOT coalesce(a.label = '{NORMAL_LABEL}', false)) AS n_true_outliers,
       any_value(t.threshold) AS threshold
FROM all_scored a CROSS JOIN threshold t"""

CLUSTER_INSPECTION_SQL = f"""WITH {_CURRENT}
SELECT 0 AS cluster, label, count(*) AS n FROM current_rows WHERE valid AND {_NORMAL} GROUP BY label"""

ATTACH_LABELS_SQL = _scored(_EDGE) + f"""
SELECT conn_id, label, [{", ".join(f"z{j}" for j in range(_WIDTH))}] AS z FROM standardized"""

ATTACH_MODEL_SQL = _scored(_EDGE) + """
SELECT conn_id, model_id, threshold, score, flagged AS is_outlier FROM scored"""

SCORE_BY_PROTOCOL_SQL = _scored(_EDGE) + """
SELECT protocol_type, service, count(*) AS n_scored, count(*) FILTER (WHERE flagged) AS n_flagged,
       count(*) FILTER (WHERE flagged) / count(*) AS flagged_share
FROM scored GROUP BY protocol_type, service"""

SENSOR_BASELINE_DRIFT_SQL = _scored(_EDGE) + f"""
SELECT sensor_id, to_timestamp(floor(epoch(captured_at) / 86400) * 86400) AS day_start,
       count(*) AS n_normal, avg(score) AS mean_score, max(score) AS max_score,
       count(*) FILTER (WHERE flagged) AS n_false_alarms
FROM scored WHERE {_NORMAL}
GROUP BY ALL"""
