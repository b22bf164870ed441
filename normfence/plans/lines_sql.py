"""Reference SQL for the delivered-line jobs, for checking them against an independent engine.

DuckDB queries over ``conn_lines`` registered as a view. The first delivery of a
``line_id`` is its row with the smallest ``batch_seq``, then ``arrived_at``.
"""

from __future__ import annotations

from normfence.layout import FEATURE_FIELDS, LABEL_FIELD, N_FIELDS

# A plain decimal number, as in the line parser.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

_TOKENS = ", ".join(f"trim(f[{i + 1}], ' ') AS t{k}" for k, i in enumerate(FEATURE_FIELDS))
_OK = " AND ".join(
    f"regexp_full_match(t{k}, '{_NUMBER}') AND coalesce(isfinite(TRY_CAST(t{k} AS DOUBLE)), false)"
    for k in range(len(FEATURE_FIELDS))
)

_PARSED = f"""WITH first_rows AS (
    SELECT * FROM conn_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY batch_seq, arrived_at) = 1
),
split AS (
    SELECT line_id, sensor_id, batch_seq,
           string_split(CASE WHEN suffix(line, chr(13)) THEN line[:-2] ELSE line END, ',') AS f
    FROM first_rows
),
tokens AS (SELECT *, len(f) AS n_fields, {_TOKENS} FROM split),
parsed AS (
    SELECT *, n_fields = {N_FIELDS} AND coalesce({_OK}, false) AS valid FROM tokens
)"""

INGEST_RECORDS_SQL = _PARSED + f"""
SELECT line_id, sensor_id, batch_seq, f[2] AS protocol_type, f[3] AS service, f[4] AS flag,
       [{", ".join(f"CAST(t{k} AS DOUBLE)" for k in range(len(FEATURE_FIELDS)))}] AS features,
       nullif(f[{LABEL_FIELD + 1}], '') AS label
FROM parsed WHERE valid"""

QUARANTINE_BAD_LINES_SQL = _PARSED + f"""
SELECT line_id, batch_seq,
       CASE WHEN n_fields <> {N_FIELDS} THEN 'field_count' ELSE 'bad_number' END AS reason,
       CAST(n_fields AS INTEGER) AS n_fields
FROM parsed WHERE NOT valid"""

SPLIT_LABEL_SQL = """WITH first_rows AS (
    SELECT * FROM conn_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY batch_seq, arrived_at) = 1
),
split AS (
    SELECT line_id, string_split(CASE WHEN suffix(line, chr(13)) THEN line[:-2] ELSE line END, ',') AS f
    FROM first_rows
)
SELECT line_id,
       CASE WHEN len(f) > 1 THEN nullif(f[-1], '') END AS label,
       CAST(len(f) AS INTEGER) AS n_fields,
       coalesce(len(f) > 1 AND f[-1] = 'normal.', false) AS is_normal
FROM split"""

_WIDTH = len(FEATURE_FIELDS)
_Z = ", ".join(
    f"((CAST(t{k} AS DOUBLE) - m.means[{k + 1}]) / CASE WHEN m.stddevs[{k + 1}] = 0 THEN 1 ELSE m.stddevs[{k + 1}] END) AS z{k}"
    for k in range(_WIDTH)
)
_DIST = " + ".join(f"(z{k} - c[{k + 1}]) * (z{k} - c[{k + 1}])" for k in range(_WIDTH))

# Lines scored against the latest 'edge_baseline' model; those strictly above its threshold.
STREAM_VALIDATION_SQL = _PARSED + f""",
model AS (
    SELECT * FROM models WHERE model_name = 'edge_baseline' ORDER BY trained_at DESC, model_id DESC LIMIT 1
),
z AS (SELECT p.line_id, p.batch_seq, nullif(p.f[{LABEL_FIELD + 1}], '') AS label, {_Z}, m.centroids, m.threshold
      FROM parsed p CROSS JOIN model m WHERE p.valid),
d AS (SELECT *, list_min(list_transform(centroids, lambda c: {_DIST})) AS score FROM z)
SELECT line_id, batch_seq, label, score FROM d WHERE score > threshold"""

_MEANS = ", ".join(f"avg(CAST(t{k} AS DOUBLE))" for k in range(_WIDTH))
_SDS = ", ".join(f"stddev_pop(CAST(t{k} AS DOUBLE))" for k in range(_WIDTH))
_ZS = ", ".join(
    f"((CAST(b.t{k} AS DOUBLE) - s.means[{k + 1}]) / CASE WHEN s.stddevs[{k + 1}] = 0 THEN 1 ELSE s.stddevs[{k + 1}] END) AS z{k}"
    for k in range(_WIDTH)
)

# A one-centroid model fitted on the valid lines labelled exactly 'normal.', threshold at rank 2000.
TRAIN_MODEL_SQL = _PARSED + f""",
baseline AS (SELECT * FROM parsed WHERE valid AND f[{LABEL_FIELD + 1}] = 'normal.'),
stats AS (SELECT count(*) AS n, [{_MEANS}] AS means, [{_SDS}] AS stddevs FROM baseline),
z AS (SELECT {_ZS} FROM baseline b CROSS JOIN stats s),
centroid AS (SELECT [{", ".join(f"avg(z{k})" for k in range(_WIDTH))}] AS c FROM z),
scores AS (SELECT {_DIST} AS score FROM z CROSS JOIN centroid),
threshold AS (SELECT min(score) AS threshold FROM (SELECT score FROM scores ORDER BY score DESC LIMIT 2000))
SELECT (SELECT list(name ORDER BY feature_pos) FROM feature_specs WHERE role = 'feature') AS feature_names,
       s.n AS n_rows, s.means, s.stddevs, [c.c] AS centroids, 2000 AS top_n, t.threshold
FROM stats s CROSS JOIN centroid c CROSS JOIN threshold t"""
