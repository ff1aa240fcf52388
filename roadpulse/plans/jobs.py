"""One function per named job, each of the form ``job(spark, data_dir)``.

`data_dir` is a folder holding the landed tables as
``accident_reports.parquet``, ``csv_lines.parquet`` and
``upload_events.parquet``. Every job reads them with a declared schema and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schema, workspace
from roadpulse.operators import (cleaning, clusters, features, follow_on, forecast, history, incidents, places, quality, reports, sketches,
                                 sql_reports as sql_texts, upsert, weather)
from roadpulse.ml import alerts, clearance, dataset, evaluation, importance, search
from roadpulse.plans import batch, model, withdrawal
from roadpulse.sources import archive, csv_files, tables, uploads


# What models learn from lies before this time, what they are tried on after it.
CUTOFF = dt.datetime(2022, 1, 1)


def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of `data_dir`: cleaned and derived once per version
    of the input files, written to the shared folder and reused by every
    report, as the published master_clean is in production."""
    path = tables.table_path(data_dir, tables.REPORTS_TABLE)
    return workspace.materialized(spark, "master_clean", workspace.files_fingerprint(spark, path),
                                  lambda: features.master_clean(tables.read_reports(spark, path)))


# Cleaning and features.

def incidents_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table: the feature table without its seven derived columns."""
    return _master(spark, data_dir).select(*schema.CLEAN_COLUMNS)


def master_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table: clean rows plus calendar parts, clearance minutes and rush-hour and weekend flags."""
    return _master(spark, data_dir)


def ml_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table: the feature table without identifiers of place and time."""
    return features.ml_ready(_master(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, duplicates removed, incomplete rows removed and rows left by cleaning."""
    return cleaning.cleaning_audit(tables.reports(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and NULL count of every column, before (raw) and after (master) processing."""
    raw = tables.reports(spark, data_dir)
    return quality.table_profile([("raw", raw), ("master", _master(spark, data_dir))])


# The five published reports.

def state_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per state, largest first."""
    return reports.state_hotspots(_master(spark, data_dir))


def rush_hour_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and mean severity inside and outside rush hour."""
    return reports.rush_hour_impact(_master(spark, data_dir))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean severity per weather condition with more than 20 accidents, most severe first."""
    return reports.weather_impact(_master(spark, data_dir))


def traffic_signals_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean severity and mean clearance time at traffic signals versus elsewhere."""
    return reports.traffic_signals_analysis(_master(spark, data_dir))


def slowest_cities_to_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clearance time per (city, state) with more than 10 accidents, slowest first."""
    return reports.slowest_cities_to_clear(_master(spark, data_dir))


# The SQL-style reports.

def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (city, state) pairs with the most accidents."""
    return reports.top_cities(_master(spark, data_dir))


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per named weekday, busiest first."""
    return reports.count_by_weekday(_master(spark, data_dir))


def most_severe_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five states with the highest mean severity among states with more than 100 accidents."""
    return reports.most_severe_states(_master(spark, data_dir))


def severity_by_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean severity and rows per visibility band, most severe first."""
    return reports.severity_by_visibility(_master(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per calendar month, all years pooled, in month order."""
    return reports.monthly_trend(_master(spark, data_dir))


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five SQL reports, run as SQL text over the feature table, in one table."""
    return sql_texts.run_sql_reports(_master(spark, data_dir))


# Dashboard tables.

def geo_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and mean severity per one-degree grid cell, for the risk map."""
    return reports.geo_risk_grid(_master(spark, data_dir))


def city_clearance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty (city, state) pairs with the longest mean clearance time."""
    return reports.city_clearance_ranking(_master(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per (weekday, hour), the commuter matrix."""
    return reports.weekday_hour_heatmap(_master(spark, data_dir))


def weather_severity_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per weather condition split by severity level."""
    return reports.weather_severity_stack(_master(spark, data_dir))


def signal_impact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean affected road length at traffic signals versus elsewhere."""
    return reports.signal_impact_distance(_master(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per state: volume, severity, severe share, clearance time and timing shares."""
    return reports.state_summary(_master(spark, data_dir))


def road_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, severity and clearance time with and without each of the thirteen road features."""
    return reports.road_feature_impact(_master(spark, data_dir))


def year_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and mean severity per (year, month), in time order."""
    return reports.year_month_trend(_master(spark, data_dir))


def rush_hour_weekend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, severity and clearance time for rush hour crossed with weekend."""
    return reports.rush_hour_weekend_matrix(_master(spark, data_dir))


def hourly_severity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean severity and clearance time per hour of day."""
    return reports.hourly_severity_profile(_master(spark, data_dir))


def county_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and mean severity per (county, state), largest first."""
    return reports.county_hotspots(_master(spark, data_dir))


def day_night_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, severity and clearance time by daylight versus night."""
    return reports.day_night_severity(_master(spark, data_dir))


def wind_direction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and mean severity per wind direction, spellings merged."""
    return reports.wind_direction_summary(_master(spark, data_dir))


def severity_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each severity level per year."""
    return reports.severity_share_by_year(_master(spark, data_dir))


def city_rank_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest cities of each state, ties sharing a rank."""
    return reports.city_rank_within_state(_master(spark, data_dir))


def state_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per (state, year) with the change from the previous year."""
    return reports.state_year_growth(_master(spark, data_dir))


def state_daily_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accidents per state with a trailing seven-day mean."""
    return reports.state_daily_rolling_counts(_master(spark, data_dir))


def severity4_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth-of-a-degree cells where severity-4 accidents make up the largest share."""
    return reports.severity4_hotspot_cells(_master(spark, data_dir))


def clearance_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with negative or longer than seven-day clearance times, for review."""
    return reports.clearance_time_anomalies(_master(spark, data_dir))


def clearance_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile clearance time per state."""
    return sketches.clearance_time_percentiles(_master(spark, data_dir))


# Raw-feed quality.

def quarantine_invalid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports that break a validation rule, one row per broken rule."""
    return quality.quarantine_invalid_reports(tables.reports(spark, data_dir))


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, NaN and distinct-value counts for every raw column."""
    return quality.column_quality_report(tables.reports(spark, data_dir))


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw reports that cleaning collapses into one row."""
    return quality.duplicate_report_groups(tables.reports(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups shared by each pair of feeds."""
    return quality.feed_overlap(tables.reports(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities written several ways (case, spaces, Unicode forms) within one state."""
    return quality.city_name_variants(tables.reports(spark, data_dir))


def upload_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, distinct reports, time range, late and incomplete rows."""
    return quality.upload_file_stats(tables.reports(spark, data_dir))


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late reports land, per month of arrival."""
    return quality.late_report_audit(tables.reports(spark, data_dir))


def street_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty road segments with the most distinct reports."""
    return quality.street_hotspots(tables.reports(spark, data_dir))


def report_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed report table: the newest version of each report id."""
    return upsert.latest_by_key(tables.reports(spark, data_dir))


def approx_distinct_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cities per state from an HLL sketch."""
    return sketches.approx_distinct_cities_per_state(tables.reports(spark, data_dir))


def approx_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty (street, state) groups with the most raw rows."""
    return sketches.approx_top_streets(tables.reports(spark, data_dir))


def _latest_columns(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """`report_upsert_latest` with some columns only, so that the others are not shuffled."""
    kept = [c for c in schema.RAW_COLUMNS if c in (*columns, "source_key", "received_at")]
    return upsert.latest_by_key(tables.reports(spark, data_dir).select(*kept))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents that happened close to an earlier one not yet cleared."""
    return follow_on.secondary_accidents(_latest_columns(spark, data_dir, follow_on.PLACED_COLUMNS))


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents, severe ones and days since the last one at each accident's place in the year before."""
    return places.place_history(_latest_columns(spark, data_dir, follow_on.PLACED_COLUMNS))


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each report with the time it was valid, from the stored history that new files are merged into."""
    folder = workspace.work_dir(spark, "report-history", workspace.input_tag(data_dir))
    return history.report_versions(history.merge_arrivals(spark, tables.reports(spark, data_dir), folder))


def merged_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per real incident, merged from the reports of all feeds."""
    latest = _latest_columns(spark, data_dir, ["id", "source", *schema.CLEAN_COLUMNS])
    return incidents.merged_incidents(latest, incident_clusters(spark, data_dir))


def weekly_accident_forecast(spark: SparkSession, data_dir: str, first_week: dt.date = dt.date(2023, 1, 2),
                             last_week: dt.date = dt.date(2023, 12, 25)) -> DataFrame:
    """Daily accidents per state forecast each Monday for the week ahead, beside what happened."""
    return forecast.weekly_forecast(_master(spark, data_dir), first_week, last_week)


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weather values filled from the station's latest observation."""
    return weather.fill_weather_gaps(tables.reports(spark, data_dir))


# Landing bucket.

def upload_trigger_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket notifications that start a processing run, once per event id."""
    return uploads.accepted_notifications(tables.upload_events(spark, data_dir))


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files announced by notifications against files whose rows landed."""
    return uploads.upload_reconciliation(tables.upload_events(spark, data_dir),
                                         tables.reports(spark, data_dir),
                                         tables.csv_lines(spark, data_dir))


# Landed CSV files.

def csv_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed report rows parsed from landed CSV files."""
    valid, _ = csv_files.ingest_csv_lines(tables.csv_lines(spark, data_dir))
    return valid


def duplicate_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files whose text repeats another file exactly."""
    return csv_files.duplicate_files(tables.csv_lines(spark, data_dir))


# The whole batch job.

def incident_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the seven datasets for `data_dir` under the shared work
    folder and returns the manifest."""
    root = workspace.work_dir(spark, "published", workspace.input_tag(data_dir))
    return batch.refresh(spark, tables.reports(spark, data_dir), root)


def csv_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the seven datasets from parsed reports and landed CSV text together."""
    root = workspace.work_dir(spark, "published-with-csv", workspace.input_tag(data_dir))
    return batch.refresh_with_csv(spark, tables.reports(spark, data_dir), tables.csv_lines(spark, data_dir), root)


def withdraw_removed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the seven datasets without the rows of files that were removed from the landing bucket."""
    valid, _ = csv_files.ingest_csv_lines(tables.csv_lines(spark, data_dir))
    together = tables.reports(spark, data_dir).unionByName(valid.drop("line_no"), allowMissingColumns=True)
    root = workspace.work_dir(spark, "published-without-removed", workspace.input_tag(data_dir))
    return withdrawal.publish_without_removed(spark, together, tables.upload_events(spark, data_dir), root)


def csv_archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports archived as one CSV file, as read back from it."""
    path = workspace.work_dir(spark, "archives", workspace.input_tag(data_dir), uuid.uuid4().hex)
    archive.write_archive(tables.reports(spark, data_dir), path)
    return archive.restore_archive(spark, path, schema.RAW_SCHEMA)


# Severity model.

def _model_dir(spark: SparkSession, data_dir: str) -> str:
    version = workspace.files_fingerprint(spark, f"{data_dir}/accident_reports.parquet")
    return workspace.work_dir(spark, "models", workspace.input_tag(data_dir), version)


def _trained(spark: SparkSession, data_dir: str) -> str:
    folder = _model_dir(spark, data_dir)
    model.ensure_trained(spark, tables.reports(spark, data_dir), folder)
    return folder


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows with a deterministic train, validation or test split."""
    return dataset.training_split(features.ml_ready(_master(spark, data_dir)))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per split of always predicting the most common training severity."""
    return dataset.majority_baseline(training_split(spark, data_dir))


def severity_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches the candidate models, stores the most accurate and returns the leaderboard."""
    return model.train(spark, tables.reports(spark, data_dir), _model_dir(spark, data_dir))


def severity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's predictions and class probabilities for the test rows."""
    return model.test_predictions(spark, _trained(spark, data_dir)).drop("state")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro F1 and weighted F1 of the test predictions."""
    return evaluation.classification_metrics(model.test_predictions(spark, _trained(spark, data_dir)))


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted severity counts on the test rows."""
    return evaluation.confusion(model.test_predictions(spark, _trained(spark, data_dir)))


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class support, precision, recall and F1 of the test predictions."""
    return evaluation.class_scores(model.test_predictions(spark, _trained(spark, data_dir))).drop("correct")


def prediction_accuracy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and severe-case recall per state."""
    return evaluation.accuracy_by_group(model.test_predictions(spark, _trained(spark, data_dir)), "state")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source feature's share of the stored model's importance, ranked."""
    return model.importance(spark, _trained(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy that the stored model loses on the test rows when one feature is mixed up."""
    folder = _trained(spark, data_dir)
    test = model.split_rows(spark, folder).filter("split = 'test'").drop("split")
    return importance.permutation_importance(search.load_model(folder), test)


def publish_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the seven datasets, trains on the published ml_ready and reports how the model does."""
    root = workspace.work_dir(spark, "published-and-trained", workspace.input_tag(data_dir))
    return model.publish_and_train(spark, tables.reports(spark, data_dir), root, f"{_model_dir(spark, data_dir)}-published")


def severity_model_drift(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Monthly accuracy on newly arrived reports of a model trained on those before `cutoff`."""
    folder = f"{_model_dir(spark, data_dir)}-before-{cutoff:%Y%m%d%H%M%S}"
    return model.severity_drift(spark, tables.reports(spark, data_dir), cutoff, folder)


def severe_case_alerts(spark: SparkSession, data_dir: str, alert_share: float = 0.1) -> DataFrame:
    """Test reports ranked by how likely they are of severity 4, the top share flagged."""
    folder, rows = f"{_model_dir(spark, data_dir)}-severe", training_split(spark, data_dir)
    alerts.train_severe_model(rows.filter("split = 'train'").drop("split"), folder)
    return alerts.severe_alerts(PipelineModel.load(folder), rows.filter("split = 'test'").drop("split"), alert_share)


def severe_case_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the severity-4 test reports that the alerts flag, beside the share that the accuracy-driven model finds."""
    severe = F.col("severity") == 4
    flagged = severe_case_alerts(spark, data_dir).filter(severe).agg(F.avg(F.col("flagged").cast("double")).alias("alert_recall"))
    found = severity_predictions(spark, data_dir).filter(severe).agg(
        F.count("*").alias("severe_rows"), F.avg((F.col("predicted_severity") == 4).cast("double")).alias("model_recall"))
    return found.join(flagged, how="left")


def clearance_time_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Clearance times forecast for accidents from `cutoff` on, by a model fitted on those before."""
    known, new = clearance.split_at(_master(spark, data_dir), cutoff)
    folder = f"{_model_dir(spark, data_dir)}-clearance"
    clearance.train_clearance_model(known, folder)
    return clearance.forecast_clearance(PipelineModel.load(folder), new)


# Clustering.

def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of one incident from different feeds, linked by place and time."""
    return clusters.incident_clusters(tables.reports(spark, data_dir))


def hotspot_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve accident hotspot centres from k-means on coordinates."""
    return clusters.hotspot_centers(_master(spark, data_dir))


def csv_report_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV records that fail parsing: source_key, line_no, reason."""
    _, quarantined = csv_files.ingest_csv_lines(tables.csv_lines(spark, data_dir))
    return quarantined


def csv_ingest_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and quarantined records per landed CSV file."""
    valid, quarantined = csv_files.ingest_csv_lines(tables.csv_lines(spark, data_dir))
    return csv_files.ingest_counts(valid, quarantined)
