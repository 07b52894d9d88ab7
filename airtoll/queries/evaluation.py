"""Evaluation queries for logged models, each identified by ``study`` and ``stage``."""

from pyspark.sql import DataFrame, SparkSession

from airtoll.operators import metrics, roc, significance
from airtoll.operators.bootstrap import auc_confidence_interval
from airtoll.operators.panel import COUNTY_YEAR
from airtoll.queries.sql_parts import CONFUSION_COUNTS_SQL, roc_auc_sql
from airtoll.sources.tables import read_table
from airtoll.storage.folders import materialize, run_folder
from airtoll.storage.reports import write_study_reports

MODEL_KEY = ("study", "stage")

USABLE_SCORES_SQL = (
    "SELECT * FROM scored_rows WHERE label IN (0, 1) AND isfinite(score)"
)
BINARY_PREDICTIONS_SQL = (
    "SELECT * FROM scored_rows WHERE label IN (0, 1) AND prediction IN (0, 1)"
)
FINITE_PREDICTIONS_SQL = (
    "SELECT * FROM scored_rows WHERE isfinite(label) AND isfinite(prediction)"
)


def _read_scored_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "scored_rows")


def auc_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC from its scores."""
    return roc.roc_area(_read_scored_rows(spark, sf_dir), MODEL_KEY)


ROC_AUC_SQL = roc_auc_sql(USABLE_SCORES_SQL, "study, stage")


def approx_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.003 using a 1,000-point sketch of its scores."""
    return roc.approximate_roc_area(_read_scored_rows(spark, sf_dir), MODEL_KEY)


def bootstrap_auc_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's AUC with a 95% confidence interval from 200 bootstrap resamples."""
    return auc_confidence_interval(_read_scored_rows(spark, sf_dir), MODEL_KEY)


def tuning_gain_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run DeLong's test on each study's AUC gain from tuning, using paired county-years."""
    paired_scores = significance.pair_stage_scores(_read_scored_rows(spark, sf_dir))
    return significance.auc_difference(paired_scores, ["study"], COUNTY_YEAR)


TUNING_GAINS_SQL = f"""
    WITH entries AS (
        {USABLE_SCORES_SQL} AND county_id IS NOT NULL
        QUALIFY score_id = max(score_id) OVER (PARTITION BY study, stage, county_id, yr)
    ), cases AS (
        SELECT study, county_id, yr, label, b.score AS baseline, t.score AS tuned
        FROM entries b JOIN entries t USING (study, county_id, yr, label)
        WHERE b.stage = 'baseline' AND t.stage = 'tuned'
    ), placed AS (
        SELECT own.study, own.label,
            avg(0.5 + (own.label - 0.5) * sign(own.baseline - other.baseline)) AS baseline,
            avg(0.5 + (own.label - 0.5) * sign(own.tuned - other.tuned)) AS tuned
        FROM cases own JOIN cases other ON own.study = other.study AND own.label <> other.label
        GROUP BY own.study, own.label, own.county_id, own.yr
    ), studies AS (
        SELECT study,
            count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
            avg(baseline) FILTER (label = 1) AS baseline_auc,
            avg(tuned) FILTER (label = 1) AS tuned_auc,
            var_samp(tuned - baseline) FILTER (label = 1) AS v1,
            var_samp(tuned - baseline) FILTER (label = 0) AS v0
        FROM placed GROUP BY study
    )
    SELECT study, n_positive, n_negative, baseline_auc, tuned_auc,
        if(abs(gain) < 1e-12, 0, gain) AS auc_gain, if(error < 1e-12, 0, error) AS std_error,
        auc_gain / nullif(std_error, 0) AS z_score
    FROM (
        SELECT *, tuned_auc - baseline_auc AS gain, sqrt(v1 / n_positive + v0 / n_negative) AS error
        FROM studies WHERE least(n_positive, n_negative) >= 2
    )
"""


def auc_hard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's AUC and per-class recall from its 0/1 predictions."""
    return metrics.with_recalls(
        metrics.confusion_counts(_read_scored_rows(spark, sf_dir), MODEL_KEY)
    )


RECALLS_SQL = f"""
    SELECT *, tp / nullif(tp + fn, 0) AS tpr, tn / nullif(tn + fp, 0) AS tnr,
        (tpr + tnr) / 2 AS auc_hard
    FROM (
        SELECT study, stage, {CONFUSION_COUNTS_SQL}
        FROM ({BINARY_PREDICTIONS_SQL}) GROUP BY study, stage
    )
"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each model's rows by actual and predicted class, for any number of classes."""
    return metrics.confusion_matrix(_read_scored_rows(spark, sf_dir), MODEL_KEY)


CONFUSION_MATRIX_SQL = f"""
    WITH used AS ({FINITE_PREDICTIONS_SQL}), classes AS (
        SELECT study, stage, label AS class FROM used
        UNION SELECT study, stage, prediction FROM used
    ), cells AS (
        SELECT study, stage, a.class AS label, b.class AS prediction
        FROM classes a JOIN classes b USING (study, stage)
    )
    SELECT study, stage, label, prediction, count(score_id) AS n_rows
    FROM cells LEFT JOIN used USING (study, stage, label, prediction) GROUP BY ALL
"""


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's MSE, MAE, RMSE, R squared and explained variance."""
    return metrics.regression_metrics(_read_scored_rows(spark, sf_dir), MODEL_KEY)


def _regression_metrics_sql(source_sql: str) -> str:
    return f"""
    SELECT study, stage, count(*) AS n_rows, avg((prediction - label) ** 2) AS mse,
        avg(abs(prediction - label)) AS mae, sqrt(mse) AS rmse,
        CASE WHEN min(label) < max(label) THEN 1 - mse / var_pop(label) END AS r2,
        avg((prediction - mean_label) ** 2) AS explained_variance
    FROM (SELECT *, avg(label) OVER (PARTITION BY study, stage) AS mean_label FROM ({source_sql}))
    GROUP BY study, stage
    """


REGRESSION_METRICS_SQL = _regression_metrics_sql(FINITE_PREDICTIONS_SQL)


def write_metrics_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return six metrics before and after tuning, and write them to one text report per study."""
    reports = materialize(metrics.study_reports(_read_scored_rows(spark, sf_dir)))
    write_study_reports(reports, run_folder(spark, "reports"))
    return reports


STUDY_REPORTS_SQL = f"""
    WITH used AS ({BINARY_PREDICTIONS_SQL} AND isfinite(score)), report_lines AS (
        SELECT study, line_no::INT AS line_no, if(line_no <= 6, 'baseline', 'tuned') AS stage,
            (line_no - 1) % 6 + 1 AS place
        FROM (
            SELECT study, unnest(range(1, 13)) AS line_no
            FROM (SELECT DISTINCT study FROM scored_rows)
        )
    )
    SELECT study, line_no, stage,
        ['auc', 'mse', 'mae', 'rmse', 'r2', 'explained_variance'][place] AS metric,
        [auc, mse, mae, rmse, r2, explained_variance][place] AS metric_value
    FROM report_lines
    LEFT JOIN ({roc_auc_sql("SELECT * FROM used", "study, stage")}) USING (study, stage)
    LEFT JOIN ({_regression_metrics_sql("SELECT * FROM used")}) USING (study, stage)
"""


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return roc.roc_curve(_read_scored_rows(spark, sf_dir), MODEL_KEY)


COUNTS_BY_THRESHOLD_SQL = f"""
    SELECT DISTINCT study, stage, score AS threshold,
        count(*) FILTER (label = 1) OVER at_or_above AS tp,
        count(*) FILTER (label = 0) OVER at_or_above AS fp,
        count(*) FILTER (label = 1) OVER model AS positives,
        count(*) FILTER (label = 0) OVER model AS negatives
    FROM ({USABLE_SCORES_SQL})
    WINDOW model AS (PARTITION BY study, stage),
        at_or_above AS (PARTITION BY study, stage ORDER BY score DESC)
"""

ROC_CURVE_SQL = f"""
    SELECT study, stage, threshold, tp, fp, tp / nullif(positives, 0) AS tpr,
        fp / nullif(negatives, 0) AS fpr, tp / (tp + fp) AS ppv
    FROM ({COUNTS_BY_THRESHOLD_SQL})
"""


def best_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each model's best threshold by balanced accuracy, as an alternative to undersampling."""
    return roc.best_threshold(_read_scored_rows(spark, sf_dir), MODEL_KEY)


BEST_THRESHOLD_SQL = f"""
    SELECT study, stage, threshold, negatives - fp AS tn, fp, positives - tp AS fn, tp,
        (tp / positives + tn / negatives) / 2 AS auc_hard
    FROM ({COUNTS_BY_THRESHOLD_SQL}) WHERE positives > 0 AND negatives > 0
    QUALIFY row_number() OVER (
        PARTITION BY study, stage ORDER BY tp * negatives - fp * positives DESC, threshold DESC) = 1
"""


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rates; undersampling causes miscalibration."""
    return metrics.calibration(_read_scored_rows(spark, sf_dir), MODEL_KEY)


CALIBRATION_SQL = """
    SELECT study, stage, least(floor(score * 10), 9)::INT AS bin_no, count(*) AS n_rows,
        avg(score) AS mean_score, avg(label) AS positive_share, avg((score - label) ** 2) AS brier
    FROM scored_rows WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
    GROUP BY ALL
"""


def errors_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's confusion counts and error rate by state."""
    counties = read_table(spark, sf_dir, "counties")
    states = read_table(spark, sf_dir, "states")
    return metrics.errors_by_state(
        _read_scored_rows(spark, sf_dir), MODEL_KEY, counties, states
    )


ERRORS_BY_STATE_SQL = f"""
    SELECT study, stage, coalesce(state_name, '(unknown)') AS state_name, {CONFUSION_COUNTS_SQL},
        avg((label <> prediction)::INT) AS error_rate
    FROM ({BINARY_PREDICTIONS_SQL})
    LEFT JOIN counties USING (county_id) LEFT JOIN states USING (state_id)
    GROUP BY 1, 2, 3
"""
