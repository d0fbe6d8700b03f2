"""Named jobs over a folder of raw tables: each takes ``(spark, root)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each one reads the
raw tables it needs with their declared schemas and hands them to the plan
functions in ``kestrel.plans``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import bank_state, banking, biosignals, cards, forecasting, grid, market, multilabel, phases, wind
from kestrel.session import checkpoint_dir
from kestrel.sources.files import write_table
from kestrel.sources.tables import Tables
from kestrel.streaming import ingest


# --------------------------------------------------------------------------- wind and market

def hourly_power(spark: SparkSession, root: str) -> DataFrame:
    return wind.hourly_power(Tables(spark, root).power_readings)


def duplicate_power_hours(spark: SparkSession, root: str) -> DataFrame:
    return wind.duplicate_power_hours(Tables(spark, root).power_readings)


def missing_power_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wind.missing_power_hours(t.power_readings, t.spot_prices)


def trailing_power_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return wind.trailing_power_quantiles(Tables(spark, root).power_readings)


def weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    return wind.weather_hourly(Tables(spark, root).weather_obs)


def wind_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wind.wind_features(t.power_readings, t.weather_obs)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wind.wind_lag_features(t.power_readings, t.weather_obs)


def price_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wind.price_table(t.spot_prices, t.regulation_prices)


def power_histogram(spark: SparkSession, root: str) -> DataFrame:
    return wind.power_histogram(Tables(spark, root).power_readings)


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wind.feature_correlation(t.power_readings, t.weather_obs)


def site_power_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return wind.site_power_quantiles_approx(Tables(spark, root).power_readings)


def perfect_foresight_bids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.perfect_foresight_bids(t.power_readings, t.spot_prices, t.regulation_prices)


def median_bid_settlement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.median_bid_settlement(t.power_readings, t.spot_prices, t.regulation_prices)


def median_bid_backtest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.median_bid_backtest(t.power_readings, t.spot_prices, t.regulation_prices)


def portfolio_settlement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.portfolio_settlement(t.power_readings, t.spot_prices, t.regulation_prices)


def error_adjusted_bids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.error_adjusted_bids(t.power_readings, t.spot_prices, t.regulation_prices)


# --------------------------------------------------------------------------- banking

def transfers_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return banking.transfers_by_account_type(t.account_types, t.bank_accounts, t.bank_transfers)


def overdrawn_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return banking.overdrawn_accounts(t.bank_accounts, t.account_types)


def transactions_per_customer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return banking.transactions_per_customer(t.bank_accounts, t.bank_transfers)


def convert_currency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return banking.convert_currency(t.bank_accounts, t.currency_rates)


def customer_standing(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return banking.customer_standing(t.bank_accounts, t.currency_rates)


def counterparties_approx(spark: SparkSession, root: str) -> DataFrame:
    return banking.counterparties_approx(Tables(spark, root).bank_transfers)


def account_integrity(spark: SparkSession, root: str) -> DataFrame:
    return banking.account_integrity(Tables(spark, root).bank_accounts)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return banking.orphan_references({name: getattr(t, name) for name in
                                      ("bank_transfers", "bank_accounts", "currency_rates", "account_types")})


def commission_update(spark: SparkSession, root: str) -> DataFrame:
    return banking.commission_update(Tables(spark, root).currency_rates)


def credit_limit_update(spark: SparkSession, root: str) -> DataFrame:
    return banking.credit_limit_update(Tables(spark, root).account_types)


def purge_transfers(spark: SparkSession, root: str) -> DataFrame:
    return banking.purge_transfers(Tables(spark, root).bank_transfers, as_of=dt.datetime(2023, 1, 1))


def delete_set_null(spark: SparkSession, root: str) -> DataFrame:
    return banking.delete_set_null(Tables(spark, root).bank_accounts, ["0161"])


def accrue_interest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return banking.accrue_interest(t.bank_accounts, t.account_types)


def guarded_balance_update(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    changes = banking.balance_changes(t.bank_transfers, t.bank_accounts, since=dt.datetime(2022, 12, 1))
    return banking.guarded_balance_update(changes, t.account_types)


def insert_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base, batch = banking.split_batch(t.bank_accounts, dt.date(2022, 1, 1))
    return banking.insert_accounts(base, batch, t.account_types, t.currency_rates).select(
        "account_id", "open_date", "accepted", "reason")


def open_accounts(spark: SparkSession, root: str) -> DataFrame:
    return banking.open_accounts(Tables(spark, root).bank_accounts, as_of=dt.date(2023, 1, 1))


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return banking.account_statements(t.bank_accounts, t.bank_transfers, t.currency_rates)


def loan_status(spark: SparkSession, root: str) -> DataFrame:
    return cards.loan_status(Tables(spark, root).loans)


def high_limit_cards(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cards.high_limit_cards(t.cards, t.bank_register, t.bank_accounts, t.bank_customers)


def card_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cards.card_catalog(t.cards, t.bank_register)


def cards_per_customer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cards.cards_per_customer(t.bank_customers, t.bank_accounts, t.cards)


def delete_cards_by_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cards.delete_cards_by_type(t.cards, t.bank_register, "Nordkort", "Credit")


def staff_changes(spark: SparkSession, root: str) -> DataFrame:
    return cards.staff_changes(Tables(spark, root).bank_register, "%student assistant%", as_of=dt.date(2023, 1, 1))


def customer_exposure(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cards.customer_exposure(t.bank_customers, t.bank_accounts, t.loans, t.currency_rates)


def bank_schema_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bank_state.schema_violations(bank_state.checked_tables(t.cards, t.loans, t.bank_customers))


def _bank(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("bank_register", "bank_customers", "account_types", "currency_rates", "bank_accounts", "cards", "loans", "bank_transfers")
    return {name: getattr(Tables(spark, root), name) for name in names}


def bank_load(spark: SparkSession, root: str) -> DataFrame:
    return bank_state.changes(bank_state.load_bank(_bank(spark, root)))


def cascade_deletes(spark: SparkSession, root: str) -> DataFrame:
    """What goes and what is emptied when one city, all fully paid loans and all accounts without a customer are deleted."""
    deleted = {"city": (F.col("zip_code") == "1000") & (F.col("country") == "Denmark"), "loans": F.col("loan_amount") == 0,
               "bank_accounts": F.col("customer_cpr").isNull()}
    return bank_state.changes(bank_state.delete_rows(_bank(spark, root), deleted))


# --------------------------------------------------------------------------- biosignals

def signal_recordings(spark: SparkSession, root: str) -> DataFrame:
    return biosignals.signal_recordings(Tables(spark, root).sensor_samples)


def phase_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return biosignals.phase_features(t.sensor_samples, t.phase_surveys)


def phase_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return biosignals.phase_gaps(t.sensor_samples, t.phase_surveys)


def participant_roles(spark: SparkSession, root: str) -> DataFrame:
    return biosignals.participant_roles(Tables(spark, root).team_roster)


def solver_phases(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return biosignals.solver_phases(biosignals.phase_features(t.sensor_samples, t.phase_surveys),
                                    biosignals.participant_roles(t.team_roster))


def role_reactions(spark: SparkSession, root: str) -> DataFrame:
    return biosignals.role_reactions(phase_features(spark, root), participant_roles(spark, root))


def signal_timeline(spark: SparkSession, root: str) -> DataFrame:
    return biosignals.signal_timeline(Tables(spark, root).sensor_samples)


def phase_key_codes(spark: SparkSession, root: str) -> DataFrame:
    return biosignals.phase_key_codes(phase_features(spark, root))


def extreme_phases(spark: SparkSession, root: str) -> DataFrame:
    return biosignals.extreme_phases(phase_features(spark, root))


def emotion_histogram(spark: SparkSession, root: str) -> DataFrame:
    return biosignals.emotion_histogram(phase_features(spark, root))


def trim_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings of 290 to 300 seconds; the limits shrink with the recordings of a reduced data set."""
    samples = Tables(spark, root).sensor_samples
    scale = biosignals.length_scale(samples)
    return biosignals.trim_recordings(samples, min_s=290 * scale, max_s=300 * scale)


def align_recordings(spark: SparkSession, root: str) -> DataFrame:
    return biosignals.align_recordings(trim_recordings(spark, root), signal="HR", phase=3)


def recording_vectors(spark: SparkSession, root: str) -> DataFrame:
    return biosignals.recording_vectors(align_recordings(spark, root))


# --------------------------------------------------------------------------- grid labels

def label_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return grid.label_value_counts(Tables(spark, root).grid_scenarios)


def near_constant_labels(spark: SparkSession, root: str) -> DataFrame:
    return grid.near_constant_labels(Tables(spark, root).grid_scenarios)


def binarized_labels(spark: SparkSession, root: str) -> DataFrame:
    return grid.binarized_labels(Tables(spark, root).grid_scenarios)


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    return grid.label_balance(Tables(spark, root).grid_scenarios)


def split_label_families(spark: SparkSession, root: str) -> DataFrame:
    return grid.split_label_families(grid.binarized_labels(Tables(spark, root).grid_scenarios))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return grid.classification_report(grid.threshold_predictions(Tables(spark, root).grid_scenarios))


def subset_accuracy(spark: SparkSession, root: str) -> DataFrame:
    g = Tables(spark, root).grid_scenarios
    return grid.subset_accuracy(grid.threshold_predictions(g), grid.scenario_rows(g))


def roc_curves(spark: SparkSession, root: str) -> DataFrame:
    return grid.roc_curves(grid.threshold_predictions(Tables(spark, root).grid_scenarios))


# --------------------------------------------------------------------------- forecasting

def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.chronological_split(wind.wind_features(t.power_readings, t.weather_obs)).select(
        "site_id", "hour_utc", "is_test")


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    split = forecasting.chronological_split(wind.wind_features(t.power_readings, t.weather_obs))
    return forecasting.time_series_folds(split).select("site_id", "hour_utc", "position", "test_fold")


def ols_power_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.ols_power_forecast(t.power_readings, t.weather_obs)


def ols_through_origin(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.ols_through_origin(t.power_readings, t.weather_obs)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.regression_metrics(ols_power_forecast(spark, root))


def residual_summary(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.residual_summary(ols_power_forecast(spark, root))


def model_revenue_backtest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.forecast_backtest(ols_power_forecast(spark, root), t.power_readings, t.spot_prices,
                                    t.regulation_prices)


def trading_dataset(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.trading_dataset(t.power_readings, t.weather_obs, t.spot_prices, t.regulation_prices)


def model_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    forecasts = forecasting.model_forecasts(t.power_readings, t.weather_obs)
    return market.model_revenue_ranking(forecasts, t.power_readings, t.spot_prices, t.regulation_prices)


def ridge_alpha_search(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.ridge_alpha_search(t.power_readings, t.weather_obs)


def lasso_alpha_search(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.lasso_alpha_search(t.power_readings, t.weather_obs)


def lasso_coefficients(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.lasso_coefficients(t.power_readings, t.weather_obs)


def polynomial_sweep(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.polynomial_sweep(t.power_readings, t.weather_obs)


def forward_feature_selection(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.forward_feature_selection(t.power_readings, t.weather_obs)


def local_regression_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.local_regression_forecast(t.power_readings, t.weather_obs)


# --------------------------------------------------------------------------- decompositions and phase models

def phase_pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    return phases.phase_pca_loadings(phase_features(spark, root))


def frustration_pca_ols(spark: SparkSession, root: str) -> DataFrame:
    return phases.frustration_pca_ols(phase_features(spark, root))


def demand_pca(spark: SparkSession, root: str) -> DataFrame:
    return phases.demand_pca(Tables(spark, root).grid_scenarios)


def demand_pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    return phases.demand_pca_loadings(Tables(spark, root).grid_scenarios)


# --------------------------------------------------------------------------- streaming

def power_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.power_stream_ingest(spark, root)


def transfer_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    return ingest.transfer_stream_totals(spark, root)


# --------------------------------------------------------------------------- multi-label classification

def multilabel_dataset(spark: SparkSession, root: str) -> DataFrame:
    return multilabel.dataset_arrays(Tables(spark, root).grid_scenarios)


def multilabel_logistic(spark: SparkSession, root: str) -> DataFrame:
    return multilabel.multilabel_logistic(Tables(spark, root).grid_scenarios)


def multilabel_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    return multilabel.multilabel_linear_svm(Tables(spark, root).grid_scenarios)


def classifier_grid_search(spark: SparkSession, root: str) -> DataFrame:
    return multilabel.classifier_grid_search(Tables(spark, root).grid_scenarios)


def frustration_linear_svr(spark: SparkSession, root: str) -> DataFrame:
    return phases.frustration_linear_svr(phase_features(spark, root))


def frustration_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return phases.frustration_model_comparison(phase_features(spark, root))


def clustered_ols_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.clustered_ols_forecast(t.power_readings, t.weather_obs)


def clustered_forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forecasting.clustered_forest_forecast(t.power_readings, t.weather_obs)


def scenario_clusters(spark: SparkSession, root: str) -> DataFrame:
    return phases.scenario_clusters(Tables(spark, root).grid_scenarios)


def phase_clusters(spark: SparkSession, root: str) -> DataFrame:
    return phases.phase_clusters(phase_features(spark, root))


def ica_sources(spark: SparkSession, root: str) -> DataFrame:
    return phases.ica_sources(phase_features(spark, root))


def nmf_factors(spark: SparkSession, root: str) -> DataFrame:
    return phases.nmf_factors(phase_features(spark, root))


def frustration_ica_forest(spark: SparkSession, root: str) -> DataFrame:
    return phases.frustration_ica_forest(phase_features(spark, root))


def frustration_nmf_forest(spark: SparkSession, root: str) -> DataFrame:
    return phases.frustration_nmf_forest(phase_features(spark, root))


def multilabel_kernel_svm(spark: SparkSession, root: str) -> DataFrame:
    return multilabel.multilabel_kernel_svm(Tables(spark, root).grid_scenarios)


def role_archetypes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return biosignals.role_archetypes(recording_vectors(spark, root), biosignals.participant_roles(t.team_roster))


def multilabel_forest(spark: SparkSession, root: str) -> DataFrame:
    return multilabel.multilabel_forest(Tables(spark, root).grid_scenarios)


def classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    scores = os.path.join(checkpoint_dir(spark), f"classifier-scores-{uuid.uuid4().hex}")
    write_table(multilabel.classifier_scores(Tables(spark, root).grid_scenarios), scores)
    return multilabel.classifier_comparison(spark.read.parquet(scores))
