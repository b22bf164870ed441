"""Reference SQL for the model registry jobs, for checking them against an independent engine.

DuckDB queries over ``models`` and ``model_lines`` registered as views.
"""

from __future__ import annotations

from normfence.layout import WIDTH

MODEL_LOAD_SQL = """
SELECT model_name, model_id, trained_at, CAST(len(centroids) AS INTEGER) AS k,
       CAST(len(feature_names) AS INTEGER) AS width, top_n, threshold,
       means IS NOT NULL AND stddevs IS NOT NULL AS has_scaling
FROM models
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, model_id DESC) = 1"""

LIST_CENTROIDS_SQL = """
WITH clusters AS (
    SELECT model_id, feature_names, unnest(centroids) AS centroid,
           unnest(range(len(centroids))) AS cluster
    FROM models
)
SELECT model_id, CAST(cluster AS INTEGER) AS cluster, CAST(pos AS INTEGER) AS feature_pos,
       feature_names[pos + 1] AS feature_name, centroid[pos + 1] AS value
FROM clusters, unnest(range(len(centroid))) AS t(pos)"""

# A plain decimal number, as in the line parser.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

MODEL_TEXT_IMPORT_SQL = f"""
WITH first_lines AS (
    SELECT file_name, trim(line, ' ' || chr(13) || chr(10)) AS text FROM model_lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
),
unbracketed AS (
    SELECT file_name,
           CASE WHEN starts_with(text, '[') THEN regexp_replace(text[2:], '^([^\\]]*)\\]', '\\1') ELSE text END AS body
    FROM first_lines
),
parts AS (SELECT file_name, string_split(body, ',') AS p FROM unbracketed),
checked AS (
    SELECT file_name, p,
           len(p) = {WIDTH + 1}
           AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '{_NUMBER}')
                                                      AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) AS ok
    FROM parts
)
SELECT file_name,
       CASE WHEN ok THEN list_transform(p[1:{WIDTH}], lambda x: CAST(x AS DOUBLE)) END AS centroid,
       CASE WHEN ok THEN CAST(p[{WIDTH + 1}] AS DOUBLE) END AS threshold,
       coalesce(ok, false) AS ok
FROM checked"""
