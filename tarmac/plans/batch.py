"""Batch jobs over a data folder: each reads the tables it needs and returns a DataFrame.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds one
Parquet file or folder per table (``flights.parquet``, ``airports.parquet``,
...). Results are lazy DataFrames; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import (calibration, cleaning, connections, evaluation, monitoring, operations, outcomes, prior_delays,
                              records, reports, sampling)
from tarmac.sources import delivery_files, tables


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_flights(spark, data_dir)


def _strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_strict(_flights(spark, data_dir))


# ---------------------------------------------------------------- cleaning
def clean_flights_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict validation and delay label: the clean table every report reads."""
    return _strict(spark, data_dir)


def clean_flights_strict_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict clean flights with the directed route key."""
    return cleaning.clean_strict_route(_flights(spark, data_dir))


def clean_flights_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-phase (basic) validation."""
    return cleaning.clean_basic(_flights(spark, data_dir))


def clean_flights_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-phase (relaxed) validation: basic without the speed rule."""
    return cleaning.clean_relaxed(_flights(spark, data_dir))


def clean_flights_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third-phase feature table: operated flights with route, month and weekday."""
    return cleaning.clean_minimal(_flights(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and delayed per profile, against rows in and rows operated."""
    return cleaning.cleaning_audit(_flights(spark, data_dir))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-quality report: operated rows breaking each strict rule."""
    return cleaning.rule_violation_counts(_flights(spark, data_dir))


def derive_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, route, band and time-of-day columns of strict clean flights."""
    return cleaning.derive_flight_features(_strict(spark, data_dir))


# ---------------------------------------------------------------- reports
def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which day of the week has the highest delay rate?"""
    return reports.delay_by_weekday(_strict(spark, data_dir))


def delay_by_weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_weekday_name(_strict(spark, data_dir))


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_routes(_strict(spark, data_dir))


def worst_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_origins(_strict(spark, data_dir))


def delay_by_distance_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_distance(_strict(spark, data_dir), "fine")


def delay_by_distance_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_distance(_strict(spark, data_dir), "coarse")


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_airline(_strict(spark, data_dir))


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_hour(_strict(spark, data_dir))


def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_month(_strict(spark, data_dir))


def delay_by_origin_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_origin_state(_strict(spark, data_dir), tables.read_airports(spark, data_dir))


def delay_by_airline_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_airline_hour(_strict(spark, data_dir))


def airline_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airline_hour_matrix(_strict(spark, data_dir))


def flights_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flights_per_origin(_flights(spark, data_dir))


def airline_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airline_distance_stats(_flights(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_balance(_strict(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_weights(_strict(spark, data_dir))


def same_day_origin_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.same_day_origin_pair_count(_flights(spark, data_dir))


# ---------------------------------------------------------------- records
def dedupe_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of each flight."""
    return records.latest_flight_records(_flights(spark, data_dir))


def apply_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest flight records with later corrections of delay, cancellation and diversion merged in."""
    latest = records.latest_flight_records(_flights(spark, data_dir))
    return records.apply_corrections(latest, tables.read_table(spark, data_dir, "flight_corrections"))


def unknown_airport_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows whose origin or destination is missing from the airport list."""
    return records.unknown_airport_flights(_flights(spark, data_dir), tables.read_airports(spark, data_dir))


# ---------------------------------------------------------------- delivery files
def ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight rows from the raw CSV delivery lines, bound by header name."""
    return delivery_files.ingest_flight_files(tables.read_table(spark, data_dir, "flight_lines"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lines that cannot become flight rows, with the reason."""
    return delivery_files.quarantine_bad_lines(tables.read_table(spark, data_dir, "flight_lines"))


# ---------------------------------------------------------------- evaluation of stored scores
def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "model_scores")


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model's stored scores per split."""
    return evaluation.roc_auc_exact(evaluation.scored_rows(_scores(spark, data_dir)))


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from at most about 1,000 score bins per model and split (the tuning metric)."""
    return evaluation.auc_binned(evaluation.scored_rows(_scores(spark, data_dir)))


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy over scored rows and over all rows per model and split."""
    return evaluation.accuracy_report(evaluation.distinct_scores(_scores(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class counts per model and split."""
    return evaluation.confusion_matrix(evaluation.distinct_scores(_scores(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve per model and split."""
    return evaluation.roc_curve(evaluation.scored_rows(_scores(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve per model and split."""
    return evaluation.pr_curve(evaluation.scored_rows(_scores(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each probabilistic model at thresholds 0.10 to 0.90."""
    return evaluation.threshold_sweep(evaluation.probability_rows(_scores(spark, data_dir)))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-accuracy threshold per probabilistic model and split."""
    sweep = evaluation.threshold_sweep(evaluation.probability_rows(_scores(spark, data_dir)))
    return evaluation.best_threshold(sweep)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions relabelled at threshold 0.55: confusion counts and accuracy."""
    return evaluation.apply_threshold(evaluation.probability_rows(_scores(spark, data_dir)), 0.55)


def model_evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranked evaluation row per model run and split."""
    return evaluation.model_evaluation_summary(_scores(spark, data_dir))


# ---------------------------------------------------------------- sampling and splitting
def sample_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 10% sample of strict clean flights (seed 42), by flight."""
    return sampling.sample(_strict(spark, data_dir), 0.1, 42)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict clean flights labelled 'train' or 'test', 80/20 by flight (seed 42)."""
    return sampling.train_test_split(_strict(spark, data_dir))


def downsample_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one on-time flight per delayed flight."""
    return sampling.downsample(_strict(spark, data_dir))


def downsample_integer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time flights sampled at one over the truncated class ratio."""
    return sampling.downsample(_strict(spark, data_dir), integer_ratio=True)


def downsample_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 100,000 delayed flights and twice as many on-time flights."""
    return sampling.downsample(_strict(spark, data_dir), cap=100_000, ratio=2.0)


def balanced_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split first, then rebalance the train side only."""
    return sampling.balanced_split(_strict(spark, data_dir))


# ---------------------------------------------------------------- operational reports
def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.latest_flight_records(_flights(spark, data_dir))


def delay_cause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay minutes by cause per carrier and month, over flights 15+ minutes late."""
    return operations.delay_cause_minutes(_latest(spark, data_dir))


def cancellation_rate_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation rate and cancellations by code per carrier and month."""
    return operations.cancellation_rate_by_code(_latest(spark, data_dir))


def taxi_out_by_origin_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi-out congestion: mean and approximate 90th percentile per origin and hour."""
    return operations.taxi_out_by_origin_hour(_latest(spark, data_dir))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights first delivered after the usual window, per carrier and delivery month."""
    return operations.late_delivery_report(_flights(spark, data_dir))


def route_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay quartiles per directed route over strict clean flights."""
    clean = cleaning.clean(_flights(spark, data_dir), "strict", keep=("ARR_DELAY",))
    return operations.route_delay_distribution(clean)


def bank_congestion_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate per origin and 30-minute scheduled departure slot over strict clean flights."""
    clean = cleaning.clean(_flights(spark, data_dir), "strict", keep=("CRS_DEP_TIME",))
    return operations.bank_congestion_by_origin(clean)


def delay_propagation_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin, the day-by-day correlation of morning and evening delay rates."""
    return operations.delay_propagation_by_origin(_strict(spark, data_dir))


def prior_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay record of each flight's carrier, origin and route over the 28 days before it."""
    return prior_delays.prior_delay_features(_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onward connections broken by late arrivals, per airport and carrier."""
    return connections.missed_connections(tables.read_table(spark, data_dir, "aircraft_legs"))


def aircraft_rotation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay that aircraft carry from one leg to the next."""
    return connections.rotation_delays(tables.read_table(spark, data_dir, "aircraft_legs"))


# ---------------------------------------------------------------- scores in the light of outcomes
def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores turned into delay probabilities by each model's train scores."""
    return calibration.calibrate_scores(_scores(spark, data_dir))


def rescore_revised_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores judged by what later deliveries and corrections say of the flights."""
    return outcomes.rescore_revised_outcomes(_scores(spark, data_dir), apply_flight_corrections(spark, data_dir))


def model_auc_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC gaps between stored models, with confidence intervals."""
    return monitoring.auc_gaps(_scores(spark, data_dir))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly drift of the model inputs away from the first year."""
    return monitoring.input_drift(_strict(spark, data_dir))
