"""Wind trading jobs against their SQL statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from kestrel.plans import market, wind
from kestrel.plans import wind_sql as S
from kestrel.sources.tables import Tables

from compare import assert_same

CASES = {
    "hourly_power": (lambda t: wind.hourly_power(t.power_readings), S.HOURLY_POWER_SQL),
    "duplicate_power_hours": (lambda t: wind.duplicate_power_hours(t.power_readings), S.DUPLICATE_POWER_HOURS_SQL),
    "missing_power_hours": (lambda t: wind.missing_power_hours(t.power_readings, t.spot_prices),
                            S.MISSING_POWER_HOURS_SQL),
    "trailing_power_quantiles": (lambda t: wind.trailing_power_quantiles(t.power_readings),
                                 S.TRAILING_POWER_QUANTILES_SQL),
    "weather_hourly": (lambda t: wind.weather_hourly(t.weather_obs), S.WEATHER_HOURLY_SQL),
    "wind_features": (lambda t: wind.wind_features(t.power_readings, t.weather_obs), S.WIND_FEATURES_SQL),
    "lag_features": (lambda t: wind.wind_lag_features(t.power_readings, t.weather_obs), S.LAG_FEATURES_SQL),
    "price_table": (lambda t: wind.price_table(t.spot_prices, t.regulation_prices), S.PRICE_TABLE_SQL),
    "power_histogram": (lambda t: wind.power_histogram(t.power_readings), S.POWER_HISTOGRAM_SQL),
    "feature_correlation": (lambda t: wind.feature_correlation(t.power_readings, t.weather_obs),
                            S.FEATURE_CORRELATION_SQL),
    "perfect_foresight_bids": (lambda t: market.perfect_foresight_bids(t.power_readings, t.spot_prices,
                                                                        t.regulation_prices),
                               S.PERFECT_FORESIGHT_BIDS_SQL),
    "median_bid_settlement": (lambda t: market.median_bid_settlement(t.power_readings, t.spot_prices,
                                                                      t.regulation_prices),
                              S.MEDIAN_BID_SETTLEMENT_SQL),
    "median_bid_backtest": (lambda t: market.median_bid_backtest(t.power_readings, t.spot_prices,
                                                                  t.regulation_prices),
                            S.MEDIAN_BID_BACKTEST_SQL),
    "error_adjusted_bids": (lambda t: market.error_adjusted_bids(t.power_readings, t.spot_prices,
                                                                  t.regulation_prices),
                            S.ERROR_ADJUSTED_BIDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    build, sql = CASES[name]
    assert_same(build(Tables(spark, root)), root, sql, tol=1e-7)


def test_quantile_sketch_rank_error(spark, odd):
    """Approximate monthly quantiles land within 1% of the exact rank."""
    t = Tables(spark, odd)
    approx = wind.site_power_quantiles_approx(t.power_readings).collect()
    hourly = wind.hourly_power(t.power_readings).filter("actual is not null").toPandas()
    hourly["month"] = hourly["hour_utc"].dt.to_period("M").dt.start_time.dt.date
    for row in approx:
        vals = sorted(hourly[(hourly.site_id == row.site_id) & (hourly.month == row.month)]["actual"])
        n = len(vals)
        assert n == row.n
        tol = max(1, int(0.01 * n))
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            exact_rank = -(-int(q * n * 1000000) // 1000000)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol
