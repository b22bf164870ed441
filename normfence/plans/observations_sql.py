"""Reference SQL for the observation jobs, for checking them against an independent engine.

DuckDB queries over ``observations`` and ``models`` registered as views. The
first delivery of an ``obs_id`` is its row with the smallest ``batch_seq``, then
``arrived_at``.
"""

from __future__ import annotations

from normfence.layout import WIDTH

_VALID = (
    f"coalesce(features IS NOT NULL AND len(features) = {WIDTH} "
    "AND list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false))), false)"
)

_FIRST = f"""
first_rows AS (
    SELECT *, {_VALID} AS valid FROM observations
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY batch_seq, arrived_at) = 1
)"""


def _model(name: str) -> str:
    return f"""
model AS (
    SELECT * FROM models WHERE model_name = '{name}'
    ORDER BY trained_at DESC, model_id DESC LIMIT 1
)"""


_Z = ", ".join(
    f"((o.features[{j + 1}] - m.means[{j + 1}]) / CASE WHEN m.stddevs[{j + 1}] = 0 THEN 1 ELSE m.stddevs[{j + 1}] END) AS z{j}"
    for j in range(WIDTH)
)
_DIST = " + ".join(f"(z{j} - c[{j + 1}]) * (z{j} - c[{j + 1}])" for j in range(WIDTH))


def _scored(name: str) -> str:
    return f"""WITH {_model(name)},{_FIRST},
z AS (SELECT o.obs_id, o.sensor_id, o.batch_seq, o.label, o.captured_at, o.arrived_at, {_Z}, m.centroids, m.threshold
      FROM first_rows o CROSS JOIN model m WHERE o.valid),
d AS (SELECT *, list_transform(centroids, lambda c: {_DIST}) AS d FROM z),
scored AS (SELECT obs_id, sensor_id, batch_seq, label, captured_at, arrived_at, list_min(d) AS score,
                  CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS cluster,
                  d[1] AS score_first, list_min(d) > threshold AS flagged
           FROM d)"""


FEATURE_WIDTH_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE features IS NULL) AS n_null,
       CAST(min(len(features)) AS INTEGER) AS min_width,
       CAST(max(len(features)) AS INTEGER) AS max_width,
       count(*) FILTER (WHERE features IS NOT NULL AND len(features) <> {WIDTH}) AS n_ragged,
       count(*) FILTER (WHERE len(features) = {WIDTH}
                        AND NOT list_bool_and(list_transform(features, lambda x: coalesce(isfinite(x), false)))) AS n_bad_element
FROM observations"""

QUARANTINE_BAD_VECTORS_SQL = f"""WITH {_FIRST}
SELECT obs_id, batch_seq,
       CASE WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) <> {WIDTH} THEN 'wrong_width'
            WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
            ELSE 'non_finite' END AS reason,
       CAST(len(features) AS INTEGER) AS width
FROM first_rows WHERE NOT valid"""

STANDARDIZE_APPLY_SQL = _scored("edge_baseline") + f"""
SELECT obs_id, [{", ".join(f"z{j}" for j in range(WIDTH))}] AS z, label FROM z"""

STANDARDIZE_FIT_SQL = f"""WITH {_FIRST},
v AS (SELECT * FROM first_rows WHERE valid),
s AS (SELECT [{", ".join(f"avg(features[{j + 1}])" for j in range(WIDTH))}] AS means,
             [{", ".join(f"stddev_pop(features[{j + 1}])" for j in range(WIDTH))}] AS stddevs FROM v)
SELECT v.obs_id,
       [{", ".join(f"((v.features[{j + 1}] - s.means[{j + 1}]) / CASE WHEN s.stddevs[{j + 1}] = 0 THEN 1 ELSE s.stddevs[{j + 1}] END)" for j in range(WIDTH))}] AS z
FROM v CROSS JOIN s"""

ASSIGN_CLUSTERS_SQL = _scored("dc_segmented") + "\nSELECT obs_id, cluster FROM scored"

SCORE_NEAREST_SQL = _scored("dc_segmented") + "\nSELECT obs_id, cluster, score FROM scored"

SCORE_FIXED_SQL = _scored("edge_baseline") + "\nSELECT obs_id, score_first AS score FROM scored"

STREAM_OUTLIERS_SQL = _scored("edge_baseline") + "\nSELECT obs_id, batch_seq, label, score FROM scored WHERE flagged"

STREAM_BATCH_COUNTS_SQL = _scored("edge_baseline") + """,
batches AS (SELECT DISTINCT batch_seq FROM observations)
SELECT b.batch_seq,
       count(s.obs_id) AS n_scored,
       count(s.obs_id) FILTER (WHERE s.flagged) AS n_flagged
FROM batches b LEFT JOIN scored s USING (batch_seq)
GROUP BY b.batch_seq"""

STREAM_HOURLY_OUTLIER_COUNTS_SQL = _scored("edge_baseline") + """
SELECT date_trunc('hour', f.captured_at) AS window_start,
       count(*) AS n_scored, count(*) FILTER (WHERE s.flagged) AS n_flagged
FROM scored s JOIN first_rows f USING (obs_id)
GROUP BY 1"""

LATE_ARRIVAL_IMPACT_SQL = _scored("edge_baseline") + """
SELECT to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS window_start,
       count(*) AS n_scored,
       count(*) FILTER (WHERE flagged) AS n_flagged,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(captured_at) > 3600000000) AS n_late,
       count(*) FILTER (WHERE flagged AND epoch_us(arrived_at) - epoch_us(captured_at) > 3600000000) AS n_late_flagged
FROM scored GROUP BY 1"""

STREAM_INCIDENTS_SQL = _scored("edge_baseline") + """,
marked AS (SELECT *, coalesce(captured_at - lag(captured_at) OVER w >= INTERVAL 30 MINUTE, true) AS starts
           FROM scored WHERE flagged WINDOW w AS (PARTITION BY sensor_id ORDER BY captured_at, obs_id)),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY sensor_id ORDER BY captured_at, obs_id
                                                          ROWS UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT sensor_id, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS n_flagged,
       count(*) FILTER (WHERE label IS DISTINCT FROM 'normal.') AS n_true, max(score) AS max_score
FROM numbered GROUP BY sensor_id, incident"""
