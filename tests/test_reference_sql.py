"""Every job that has reference SQL gives the same rows as that SQL run in DuckDB."""

import pytest

from compare import assert_same
from conftest import scale_folder
from normfence import jobs
from normfence.plans import archive_sql, lines_sql, observations_sql, registry_sql

CASES = [
    ("current_connections", archive_sql.CURRENT_CONNECTIONS_SQL, ["conn_id"]),
    ("drop_categoricals", archive_sql.DROP_CATEGORICALS_SQL, None),
    ("assemble_features", archive_sql.ASSEMBLE_FEATURES_SQL, None),
    ("select_baseline", archive_sql.SELECT_BASELINE_SQL, ["conn_id"]),
    ("preview", archive_sql.PREVIEW_SQL, ["conn_id"]),
    ("record_count", archive_sql.RECORD_COUNT_SQL, None),
    ("feature_profile", archive_sql.FEATURE_PROFILE_SQL, ["feature_pos"]),
    ("feature_sums", archive_sql.FEATURE_SUMS_SQL, ["feature_pos"]),
    ("feature_sum_squares", archive_sql.FEATURE_SUM_SQUARES_SQL, ["feature_pos"]),
    ("feature_means", archive_sql.FEATURE_MEANS_SQL, ["feature_pos"]),
    ("feature_stddevs", archive_sql.FEATURE_STDDEVS_SQL, ["feature_pos"]),
    ("fit_model", archive_sql.FIT_MODEL_SQL, None),
    ("fit_and_detect", archive_sql.FIT_AND_DETECT_SQL, ["conn_id"]),
    ("batch_evaluation_job", archive_sql.BATCH_EVALUATION_SQL, None),
    ("cluster_inspection_job", archive_sql.CLUSTER_INSPECTION_SQL, ["cluster", "label"]),
    ("top_n_threshold", archive_sql.TOP_N_THRESHOLD_SQL, None),
    ("filter_outliers", archive_sql.FILTER_OUTLIERS_SQL, ["conn_id"]),
    ("filter_true_outliers", archive_sql.FILTER_TRUE_OUTLIERS_SQL, ["conn_id"]),
    ("outlier_counts", archive_sql.OUTLIER_COUNTS_SQL, None),
    ("score_with_stored_model", archive_sql.SCORE_WITH_STORED_MODEL_SQL, ["conn_id"]),
    ("detection_summary", archive_sql.DETECTION_SUMMARY_SQL, None),
    ("detection_by_label", archive_sql.DETECTION_BY_LABEL_SQL, ["label"]),
    ("outliers_by_sensor", archive_sql.OUTLIERS_BY_SENSOR_SQL, ["sensor_id"]),
    ("farthest_rows", archive_sql.FARTHEST_ROWS_SQL, ["rank"]),
    ("threshold_sweep", archive_sql.THRESHOLD_SWEEP_SQL, ["top_n"]),
    ("cluster_label_counts", archive_sql.CLUSTER_LABEL_COUNTS_SQL, ["cluster", "label"]),
    ("cluster_report", archive_sql.CLUSTER_REPORT_SQL, ["line_no"]),
    ("attach_labels", archive_sql.ATTACH_LABELS_SQL, ["conn_id"]),
    ("attach_model", archive_sql.ATTACH_MODEL_SQL, ["conn_id"]),
    ("score_by_protocol", archive_sql.SCORE_BY_PROTOCOL_SQL, ["protocol_type", "service"]),
    ("sensor_baseline_drift", archive_sql.SENSOR_BASELINE_DRIFT_SQL, ["sensor_id", "day_start"]),
    ("feature_width", observations_sql.FEATURE_WIDTH_SQL, None),
    ("quarantine_bad_vectors", observations_sql.QUARANTINE_BAD_VECTORS_SQL, ["obs_id"]),
    ("standardize_fit", observations_sql.STANDARDIZE_FIT_SQL, ["obs_id"]),
    ("standardize_apply", observations_sql.STANDARDIZE_APPLY_SQL, ["obs_id"]),
    ("assign_clusters", observations_sql.ASSIGN_CLUSTERS_SQL, ["obs_id"]),
    ("score_nearest", observations_sql.SCORE_NEAREST_SQL, ["obs_id"]),
    ("score_fixed", observations_sql.SCORE_FIXED_SQL, ["obs_id"]),
    ("late_arrival_impact", observations_sql.LATE_ARRIVAL_IMPACT_SQL, ["window_start"]),
    ("ingest_records", lines_sql.INGEST_RECORDS_SQL, ["line_id"]),
    ("quarantine_bad_lines", lines_sql.QUARANTINE_BAD_LINES_SQL, ["line_id"]),
    ("split_label", lines_sql.SPLIT_LABEL_SQL, ["line_id"]),
    ("model_load", registry_sql.MODEL_LOAD_SQL, ["model_name"]),
    ("list_centroids", registry_sql.LIST_CENTROIDS_SQL, ["model_id", "cluster", "feature_pos"]),
    ("model_text_import", registry_sql.MODEL_TEXT_IMPORT_SQL, ["file_name"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, key):
    folder = scale_folder("sf0.01")
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, sql, key, rel=1e-7, abs_=1e-7)


def test_train_model_job_matches_reference_sql(spark):
    folder = scale_folder("sf0.01")
    assert_same(jobs.train_model_job(spark, folder), folder, lines_sql.TRAIN_MODEL_SQL, None, rel=1e-7, abs_=1e-7)
