"""Ready-to-run jobs: each takes a session and the folder holding the tables.

The folder holds ``connections`` (typed archive), ``conn_lines`` (raw delivered
lines), ``observations`` (vectors to score), ``models`` (model registry),
``model_lines`` (legacy model files) and ``feature_specs`` (record layout), each
as ``<name>.parquet``. Every job returns a DataFrame; jobs that store results
also write them under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normfence.layout import DEFAULT_RESTARTS, DEFAULT_TOP_N
from normfence.operators.current import current_connections as merge_current
from normfence.plans import archive, categories, context, distributions, evaluation, lines, observations, reach, registry, reviews
from normfence.plans.model import load_model
from normfence.session import materialize, run_folder, tune_shuffles
from normfence.sources.tables import layout_feature_names, read_table

# The registry names of the models the standard reports score with.
BASELINE_MODEL = "edge_baseline"
SEGMENTED_MODEL = "dc_segmented"

# Cluster count used when fitting several centroids.
SEGMENT_K = 4


def _connections(spark: SparkSession, folder: str) -> DataFrame:
    tune_shuffles(spark)
    return read_table(spark, folder, "connections")


def _model(spark: SparkSession, folder: str, name: str = BASELINE_MODEL):
    return load_model(read_table(spark, folder, "models"), name)


# ----- archive: merge, projections, counts ---------------------------------
def current_connections(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per connection: re-sent copies and superseded revisions merged away."""
    con = _connections(spark, folder)
    return merge_current(con).select(*con.columns)


def drop_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows without the three symbolic fields."""
    return archive.drop_categoricals(_connections(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows with the 38 numeric fields packed into one ordered array."""
    names = layout_feature_names(spark, folder)
    return archive.assemble_features(_connections(spark, folder), names)


def select_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The known-good rows a model is trained on, as feature arrays."""
    return archive.select_baseline(_connections(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five current records with the smallest ids, with their feature vectors."""
    return archive.preview(_connections(spark, folder), 5)


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage: stored, distinct, valid current, baseline."""
    return archive.record_count(_connections(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, broken values, range, mean and spread of every feature of the current archive."""
    return archive.feature_profile(_connections(spark, folder))


def feature_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature sums over the baseline."""
    return archive.baseline_feature_totals(_connections(spark, folder), "sum", layout_feature_names(spark, folder))


def feature_sum_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature sums of squares over the baseline."""
    return archive.baseline_feature_totals(_connections(spark, folder), "sum_squares", layout_feature_names(spark, folder))


def feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature means over the baseline."""
    return archive.baseline_feature_totals(_connections(spark, folder), "mean", layout_feature_names(spark, folder))


def feature_stddevs(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature population standard deviations over the baseline."""
    return archive.baseline_feature_totals(_connections(spark, folder), "stddev", layout_feature_names(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of every baseline feature."""
    return archive.baseline_feature_quantiles(_connections(spark, folder))


# ----- fitting ---------------------------------------------------------------
def fit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit scaling statistics, one centroid and the top-2000 threshold on the archive's baseline."""
    model = archive.fit_baseline_model(_connections(spark, folder), top_n=DEFAULT_TOP_N)
    return model.fit_frame(spark)


def fit_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Four centroids of the standardized baseline, best of ten seeded k-means runs."""
    return archive.fit_kmeans(_connections(spark, folder), k=SEGMENT_K, restarts=DEFAULT_RESTARTS)


def fit_and_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the archive's normal rows, then return every current row beyond the threshold."""
    return archive.fit_and_detect(_connections(spark, folder), top_n=DEFAULT_TOP_N)


def batch_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the baseline, score the whole archive with baseline scaling, count flags and true outliers."""
    return archive.batch_evaluation(_connections(spark, folder), top_n=DEFAULT_TOP_N)


def cluster_inspection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one baseline centroid, store it and the cluster report, and count baseline rows per cluster."""
    return archive.inspect_clusters(_connections(spark, folder), run_folder(spark, "cluster-inspection"))


# ----- scoring with a stored model ------------------------------------------
def top_n_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model's top-N threshold recomputed on the current baseline."""
    return archive.top_n_threshold(_connections(spark, folder), _model(spark, folder))


def approx_top_n_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """A one-pass, bounded-memory estimate of the 2000th largest baseline score."""
    return archive.approx_top_n_threshold(_connections(spark, folder), _model(spark, folder), top_n=DEFAULT_TOP_N)


def filter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows scored strictly above the stored threshold, with labels."""
    return archive.flagged_rows(_connections(spark, folder), _model(spark, folder))


def filter_true_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged current rows whose label is not the normal label."""
    return archive.flagged_rows(_connections(spark, folder), _model(spark, folder), only_not_normal=True)


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored, flagged and truly anomalous current rows."""
    return archive.outlier_counts(_connections(spark, folder), _model(spark, folder))


def score_with_stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every current row with cluster, score and outlier flag from the stored model."""
    return archive.score_archive(_connections(spark, folder), _model(spark, folder))


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows standardized with the stored model's baseline statistics, with their labels."""
    return archive.attach_labels(_connections(spark, folder), _model(spark, folder))


def attach_model(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows with the id and threshold of the stored model that scores them, and the result."""
    return archive.attach_model(_connections(spark, folder), _model(spark, folder))


def score_by_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and flagged current rows per protocol and service."""
    return archive.score_by_protocol(_connections(spark, folder), _model(spark, folder))


def sensor_baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and capture day: normal-labelled rows, their mean and largest score, and false alarms."""
    return archive.sensor_baseline_drift(_connections(spark, folder), _model(spark, folder))


def detection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, false alarms, misses, precision and recall of the stored model against labels."""
    return archive.detection_summary(_connections(spark, folder), _model(spark, folder))


def detection_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: rows, flagged rows and flagged share."""
    return archive.detection_by_label(_connections(spark, folder), _model(spark, folder))


def outliers_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: scored, flagged and truly anomalous current rows."""
    return archive.outliers_by_sensor(_connections(spark, folder), _model(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold and flagged count for ranks 1 to 5000."""
    return archive.threshold_sweep(_connections(spark, folder), _model(spark, folder))


def farthest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 current rows farthest from normal."""
    return archive.farthest_rows(_connections(spark, folder), _model(spark, folder), 100)


def cluster_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows per nearest centroid of the segmented model and label."""
    return archive.cluster_label_counts(_connections(spark, folder), _model(spark, folder, SEGMENTED_MODEL))


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster and label counts as sorted, fixed-width report lines."""
    return archive.cluster_report(cluster_label_counts(spark, folder))


# ----- observations -----------------------------------------------------------
def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "observations")


def feature_width(spark: SparkSession, folder: str) -> DataFrame:
    """Vector widths on the scoring stream, with missing, ragged and broken vectors counted."""
    return observations.feature_width(_observations(spark, folder))


def quarantine_bad_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Observations that cannot be scored, with the reason."""
    return observations.quarantine_bad_vectors(_observations(spark, folder))


def late_arrival_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture hour: scored and flagged observations, and how many arrived more than an hour late."""
    return observations.late_arrival_impact(_observations(spark, folder), _model(spark, folder))


def standardize_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Observations z-scored with their own per-position statistics."""
    return observations.standardize_fit(_observations(spark, folder))


def standardize_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Observations z-scored with the stored model's baseline statistics."""
    return observations.standardize_apply(_observations(spark, folder), _model(spark, folder))


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation's nearest centroid of the segmented model."""
    scored = observations.score_observations(_observations(spark, folder), _model(spark, folder, SEGMENTED_MODEL))
    return scored.select("obs_id", "cluster")


def score_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation's nearest centroid of the segmented model and its squared distance."""
    return observations.score_observations(_observations(spark, folder), _model(spark, folder, SEGMENTED_MODEL))


def score_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation's squared distance to the stored model's first centroid."""
    scored = observations.score_observations(_observations(spark, folder), _model(spark, folder), fixed_cluster=0)
    return scored.select("obs_id", "score")


# ----- reviews of models and flags ----------------------------------------------
def explain_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Why each flagged connection was flagged: its three most unusual features, as seen and as expected."""
    return reviews.explain_outliers(_connections(spark, folder), _model(spark, folder), layout_feature_names(spark, folder))


def version_switch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Connections whose flag changes between the two latest versions of each stored model."""
    return reviews.switched_flags(_connections(spark, folder), _models(spark, folder))


def sensor_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Connections that are unusual for their own sensor; stores one model per sensor."""
    return reviews.sensor_outliers(_connections(spark, folder), run_folder(spark, "sensor-models"))


def rolling_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly detection counts of models trained only on earlier traffic."""
    return reviews.rolling_backtest(_connections(spark, folder))


# ----- delivered lines ----------------------------------------------------------
def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "conn_lines")


def ingest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid delivered lines as typed records, once per line id; writes records and quarantine tables."""
    out = run_folder(spark, "ingest")
    lines.ingest_to_tables(_lines(spark, folder), f"{out}/records", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/records")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines that cannot be ingested, with the reason."""
    return lines.quarantine_bad_lines(_lines(spark, folder))


def split_label(spark: SparkSession, folder: str) -> DataFrame:
    """The trailing label of each delivered line, its field count and whether it is normal."""
    return lines.split_label(_lines(spark, folder))


def train_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train from raw delivered lines and store the model; returns the stored model row."""
    names = layout_feature_names(spark, folder)
    out = run_folder(spark, "train")
    return lines.train_and_store(_lines(spark, folder), names, f"{out}/model", f"{out}/quarantine")


# ----- model registry ----------------------------------------------------------
def _models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "models")


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every stored model and what scoring needs."""
    return registry.model_versions(_models(spark, folder))


def model_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """How means, deviations and centroids changed between consecutive versions of each model."""
    return registry.version_changes(_models(spark, folder))


def list_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored centroid coordinate as a flat table."""
    return registry.list_centroids(_models(spark, folder))


def model_text_import(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy one-line model files read into centroid and threshold."""
    return registry.import_text_models(read_table(spark, folder, "model_lines"))


def model_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored model's first centroid and threshold in the legacy one-line form."""
    return registry.export_text_models(_models(spark, folder))


# ----- choosing a model, and connections in time ------------------------------
def choose_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and detection of models with 1, 2, 4 and 8 centroids, to choose how many a model needs."""
    return evaluation.compare_cluster_counts(_connections(spark, folder), names=layout_feature_names(spark, folder))


def compare_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model version judged over all possible thresholds, with its best threshold."""
    models = read_table(spark, folder, "models")
    return evaluation.compare_versions(_connections(spark, folder), models, run_folder(spark, "version-curves"))


def flag_rate_cube(spark: SparkSession, folder: str) -> DataFrame:
    """How often traffic is flagged by protocol, service, connection status and every combination."""
    return evaluation.flag_rates(_connections(spark, folder), _model(spark, folder))


def sensor_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most connections each sensor had open at once, and when."""
    return context.peak_load(_connections(spark, folder))


def alert_context_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert with its sensor's open connections, last hour and day, and the alert before it."""
    return context.alert_context(_connections(spark, folder), _model(spark, folder))


def score_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows scored by the model version that was in force when they were captured."""
    return context.score_in_force(_connections(spark, folder), read_table(spark, folder, "models"), BASELINE_MODEL)


# ----- categories, distributions and reach -------------------------------------
def categorical_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers when protocol, service and connection status count as well; stores the model and its counts."""
    return categories.detect_with_categories(_connections(spark, folder), run_folder(spark, "category-model"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each week's normal stream traffic is from the archive's, per feature, to decide when to retrain."""
    return distributions.feature_drift(_observations(spark, folder), _connections(spark, folder))


def name_attacks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The attack that each flagged observation resembles most; stores the profile of every attack."""
    out = run_folder(spark, "attack-profiles")
    distributions.attack_profiles(_connections(spark, folder)).write.parquet(out)
    return distributions.name_attacks(_observations(spark, folder), _model(spark, folder), spark.read.parquet(out))


def weekly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sensors, services and patterns per week, with how many are new or gone; stores daily summaries."""
    return reach.weekly_reach(materialize(reach.daily_summaries(_connections(spark, folder)), "daily-summaries"))
