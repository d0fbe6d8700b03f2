"""The shared trading table, the revenue ranking and dependent features against independent calculations."""

from __future__ import annotations

import numpy as np
import pandas as pd

from kestrel import jobs
from kestrel.models import linear as L
from kestrel.plans import forecasting, market
from kestrel.plans.wind_sql import PORTFOLIO_SETTLEMENT_SQL
from kestrel.sources.tables import Tables

from compare import assert_same


def test_trading_rows_are_matched_by_hour(spark, small):
    found = jobs.trading_dataset(spark, small).toPandas().set_index(["site_id", "hour_utc"]).sort_index()
    hourly = jobs.hourly_power(spark, small).toPandas()[["site_id", "hour_utc", "price_area"]]
    want = (jobs.wind_features(spark, small).toPandas().merge(hourly, on=["site_id", "hour_utc"])
            .merge(jobs.price_table(spark, small).toPandas(), on=["price_area", "hour_utc"]).set_index(["site_id", "hour_utc"]).sort_index())
    gone = jobs.missing_power_hours(spark, small).toPandas().set_index(["site_id", "hour_utc"]).index
    want = want[~want.index.isin(gone) & (want.index.get_level_values(1) != pd.Timestamp("2022-01-01"))]
    assert len(found) > 0
    pd.testing.assert_frame_equal(found, want[found.columns])


def test_revenue_ranking_equals_numpy(spark, small):
    t = Tables(spark, small)
    forecasts = forecasting.model_forecasts(t.power_readings, t.weather_obs).checkpoint()
    wide = forecasts.toPandas().pivot(index=["site_id", "hour_utc"], columns="model", values="prediction").dropna().reset_index()
    assert len(wide.columns) == 8
    rows = (wide.merge(jobs.hourly_power(spark, small).toPandas(), on=["site_id", "hour_utc"])
            .merge(jobs.price_table(spark, small).toPandas(), on=["price_area", "hour_utc"]).dropna())
    spot, up, down, actual = (rows[c].to_numpy() for c in ("spot_price", "up_price", "down_price", "actual"))

    def bid(forecast):
        """The best of all corner bids of an hour, where the volumes add up to the forecast; ties to more up volume, then to a higher bid."""
        best, chosen, most = np.full(len(rows), -np.inf), np.zeros(len(rows)), np.full(len(rows), -np.inf)
        for b in (np.zeros(len(rows)), np.ones(len(rows)), forecast):
            for u in (np.zeros(len(rows)), -np.ones(len(rows)), forecast - b):
                for d in (forecast - b - u,):
                    fits = (u >= -1) & (u <= 0) & (d >= 0) & (d <= 1)
                    worth = np.where(fits, b * spot + u * up + d * down, -np.inf)
                    same = fits & (np.abs(worth - best) <= 1e-9)
                    better = (worth > best + 1e-9) | (same & ((u > most + 1e-12) | ((np.abs(u - most) <= 1e-12) & (b > chosen))))
                    best, chosen, most = np.where(better, worth, best), np.where(better, b, chosen), np.where(better, u, most)
        return best, chosen

    ranked = {r.model: r for r in market.model_revenue_ranking(forecasts, t.power_readings, t.spot_prices, t.regulation_prices).collect()}
    foresight = bid(np.clip(actual, 0, 1))[0].sum()
    for model, r in ranked.items():
        assert r.hours == len(rows)
        assert np.isclose(r.mse, ((rows[model] - actual) ** 2).mean()) and np.isclose(r.foresight, foresight)
        b = bid(np.clip(rows[model].to_numpy(), 0, 1))[1]
        revenue = (b * spot + np.minimum(actual - b, 0) * up + np.maximum(actual - b, 0) * down).sum()
        assert np.isclose(r.revenue, revenue, rtol=0.01)
    assert [r.model for r in sorted(ranked.values(), key=lambda r: r.rank)] == sorted(ranked, key=lambda m: (-ranked[m].revenue, m))


def test_dependent_features_get_the_smallest_weights():
    rng = np.random.default_rng(9)
    for _ in range(200):  # months 2 and 3, where the season is the month less one
        n = 400
        month = np.repeat([2.0, 3.0], n // 2)
        x = np.column_stack([month, month - 1, rng.normal(size=n), 1e4 * rng.normal(size=n)])
        y = x @ [0.3, 0.1, 1.0, 1e-4] + rng.normal(scale=0.1, size=n)
        z = np.column_stack([np.ones(n), x, y])
        r = L.stack([np.linalg.qr(part, mode="r") for part in np.array_split(z, 5)])
        _, w = L.ols(r)
        centred = x - x.mean(axis=0)
        np.testing.assert_allclose(w, np.linalg.pinv(centred, rcond=1e-12) @ (y - y.mean()), atol=1e-8)
        assert abs(w[0] - w[1]) < 1e-8


def test_pooled_sites_cover_each_other(spark, small, odd):
    for root in (small, odd):
        assert_same(jobs.portfolio_settlement(spark, root), root, PORTFOLIO_SETTLEMENT_SQL)
    t = Tables(spark, small)
    site = t.power_readings.agg({"site_id": "min"}).first()[0]
    alone = market.portfolio_settlement(t.power_readings.filter(f"site_id = {site}"), t.spot_prices, t.regulation_prices).collect()
    assert alone and all(np.isclose(r.site_revenue, r.pooled_revenue) for r in alone)
