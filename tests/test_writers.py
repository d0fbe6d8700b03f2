"""Writer jobs: exact round trips, and reruns that replace output instead of appending."""

from __future__ import annotations

import os
import tempfile

from kestrel.plans import banking, grid, wind
from kestrel.sources.tables import Tables


def test_hourly_power_rerun_replaces_output(spark, small):
    t = Tables(spark, small)
    out = os.path.join(tempfile.mkdtemp(prefix="hourly-"), "table")
    stats = wind.hourly_power_job(spark, small, out)
    wind.hourly_power_job(spark, small, out)
    back = spark.read.parquet(out)
    want = wind.hourly_power(t.power_readings)
    assert stats["rejected_rows"] == 0
    assert back.count() == want.count()
    assert sorted(back.select(*want.columns).collect()) == sorted(want.collect())


def test_feature_table_partitioned_by_site(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="features-"), "table")
    wind.wind_features_job(spark, small, out)
    wind.wind_features_job(spark, small, out)
    t = Tables(spark, small)
    assert spark.read.parquet(out).count() == wind.wind_features(t.power_readings, t.weather_obs).count()
    assert any(name.startswith("site_id=") for name in os.listdir(out))


def test_bank_versions(spark, odd):
    t = Tables(spark, odd)
    base = tempfile.mkdtemp(prefix="bank-")
    banking.commission_update_job(t.currency_rates, os.path.join(base, "rates"))
    got = {r.currency: r.commission for r in spark.read.parquet(os.path.join(base, "rates")).collect()}
    want = {r.currency: r.new_commission for r in banking.commission_update(t.currency_rates).collect()}
    assert got == want
    banking.purge_transfers_job(t.bank_transfers, os.path.join(base, "transfers"))
    assert spark.read.parquet(os.path.join(base, "transfers")).count() == banking.purge_transfers(t.bank_transfers).count()
    banking.accrue_interest_job(t.bank_accounts, t.account_types, os.path.join(base, "accounts"))
    assert spark.read.parquet(os.path.join(base, "accounts")).count() == t.bank_accounts.count()


def test_label_tables(spark, small):
    g = Tables(spark, small).grid_scenarios
    base = tempfile.mkdtemp(prefix="labels-")
    grid.binarized_labels_job(g, os.path.join(base, "long"), os.path.join(base, "wide"))
    assert spark.read.parquet(os.path.join(base, "long")).count() == grid.binarized_labels(g).count()
    wide = spark.read.parquet(os.path.join(base, "wide", "line"))
    assert all(c.startswith("line_") for c in wide.columns if c not in ("scenario_id", "step"))
