"""Day-ahead bids, balancing settlement and revenue backtests per site and hour.

Bids are closed-form column expressions (see ``kestrel.functions.market``), so
predict, clip, bid and settle fuse into one stage; the only shuffles are the
joins that align power with prices and the final per-site sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.market import clip01, exact_sum, optimal_bid, settle
from kestrel.functions.timefn import utc_date
from kestrel.plans.forecasting import model_forecasts
from kestrel.plans.wind import FEATURES, hourly_power, missing_power_hours, price_table, trailing_power_quantiles, wind_features
from kestrel.sources.files import write_table

_PRICES = ["spot_price", "up_price", "down_price"]


def _with_prices(hourly: DataFrame, sites: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach the site's area prices to hourly rows; drop rows with any missing price."""
    rows = hourly.join(sites, "site_id").join(prices, ["price_area", "hour_utc"])
    cond = F.lit(True)
    for p in _PRICES:
        cond = cond & F.col(p).isNotNull()
    return rows.filter(cond)


def _site_areas(readings: DataFrame) -> DataFrame:
    return hourly_power(readings).select("site_id", "price_area").distinct()


def perfect_foresight_bids(readings: DataFrame, spot: DataFrame, regulation: DataFrame) -> DataFrame:
    """Optimal bid and balancing volumes when the forecast equals the actual output."""
    power = hourly_power(readings).select("site_id", "hour_utc", "price_area", "actual")
    rows = power.join(price_table(spot, regulation), ["price_area", "hour_utc"])
    rows = rows.filter(F.col("actual").isNotNull() & F.col("spot_price").isNotNull()
                       & F.col("up_price").isNotNull() & F.col("down_price").isNotNull())
    f = clip01("actual")
    b = optimal_bid(f, "spot_price", "up_price", "down_price")
    return rows.select("site_id", "hour_utc", f.alias("forecast"), b["bid"].alias("bid"),
                       b["up"].alias("up"), b["down"].alias("down"), b["objective"].alias("objective"))


def _median_rows(readings: DataFrame, spot: DataFrame, regulation: DataFrame) -> DataFrame:
    """Trailing-median rows with prices, each site's first hour skipped, all inputs non-null."""
    quant = trailing_power_quantiles(readings)
    first_hour = quant.groupBy("site_id").agg(F.min("hour_utc").alias("_first"))
    rows = _with_prices(quant, _site_areas(readings), price_table(spot, regulation))
    rows = rows.join(first_hour, "site_id").filter(F.col("hour_utc") > F.col("_first"))
    return rows.filter(F.col("q50").isNotNull() & F.col("actual").isNotNull())


def median_bid_settlement(readings: DataFrame, spot: DataFrame, regulation: DataFrame) -> DataFrame:
    """Bid the trailing-median forecast optimally, then settle against the actual output."""
    rows = _median_rows(readings, spot, regulation)
    f = clip01("q50")
    b = optimal_bid(f, "spot_price", "up_price", "down_price")
    s = settle(b["bid"], "actual", "spot_price", "up_price", "down_price")
    return rows.select("site_id", "hour_utc", f.alias("forecast"), b["bid"].alias("bid"),
                       s["up"].alias("up"), s["down"].alias("down"), s["revenue"].alias("revenue"))


def summarise_revenue(hourly: DataFrame) -> DataFrame:
    """Per site: hours, exact revenue and foresight sums of hourly ``revenue`` and ``objective``, and their ratio."""
    agg = hourly.groupBy("site_id").agg(F.count(F.lit(1)).alias("hours"),
                                        exact_sum("revenue").alias("_rev"),
                                        exact_sum("objective").alias("_obj"))
    return agg.select("site_id", F.col("hours").cast("long"),
                      F.col("_rev").cast("double").alias("revenue"),
                      F.col("_obj").cast("double").alias("foresight"),
                      F.when(F.col("_obj") != 0, F.col("_rev").cast("double") / F.col("_obj").cast("double")).alias("ratio"))


def revenue_summary(settled: DataFrame, foresight: DataFrame) -> DataFrame:
    """Per site summary over the hours present in both the settled bids and the foresight bids."""
    both = settled.select("site_id", "hour_utc", "revenue").join(
        foresight.select("site_id", "hour_utc", "objective"), ["site_id", "hour_utc"])
    return summarise_revenue(both)


def median_bid_backtest(readings: DataFrame, spot: DataFrame, regulation: DataFrame) -> DataFrame:
    """Per site: settled revenue of trailing-median bids and its share of perfect foresight."""
    return revenue_summary(median_bid_settlement(readings, spot, regulation),
                           perfect_foresight_bids(readings, spot, regulation))


def portfolio_settlement(readings: DataFrame, spot: DataFrame, regulation: DataFrame) -> DataFrame:
    """Monthly revenue per price area: all sites settled as one portfolio, and each site alone.

    In a portfolio one site's surplus covers another's shortfall of the same hour, so
    only the difference of the sums is settled at balancing prices. Bids are those of the trailing median.
    """
    rows = _median_rows(readings, spot, regulation)
    bid = optimal_bid(clip01("q50"), *_PRICES)["bid"]
    sites = rows.select("price_area", "hour_utc", "actual", *_PRICES, bid.alias("bid")).withColumn("revenue", settle("bid", "actual", *_PRICES)["revenue"])
    pools = sites.groupBy("price_area", "hour_utc", *_PRICES).agg(*[F.sum(c).alias(c) for c in ("bid", "actual", "revenue")])
    return (pools.groupBy("price_area", F.trunc(utc_date("hour_utc"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("revenue").alias("site_revenue"),
                 F.sum(settle("bid", "actual", *_PRICES)["revenue"]).alias("pooled_revenue")))


def error_adjusted_bids(readings: DataFrame, spot: DataFrame, regulation: DataFrame) -> DataFrame:
    """Bid model whose right-hand side is ``2*actual - forecast``; infeasible hours give nulls."""
    rows = _median_rows(readings, spot, regulation)
    rhs = 2 * F.col("actual") - clip01("q50")
    b = optimal_bid(F.col("rhs"), "spot_price", "up_price", "down_price")
    return rows.withColumn("rhs", rhs).select(
        "site_id", "hour_utc", "rhs", b["feasible"].alias("feasible"), b["bid"].alias("bid"),
        b["up"].alias("up"), b["down"].alias("down"), b["objective"].alias("objective"))


def forecast_backtest(predictions: DataFrame, readings: DataFrame, spot: DataFrame,
                      regulation: DataFrame) -> DataFrame:
    """Bid model forecasts (``site_id, hour_utc, actual, prediction``), settle, compare with foresight."""
    rows = _with_prices(predictions.filter(F.col("prediction").isNotNull() & F.col("actual").isNotNull()),
                        _site_areas(readings), price_table(spot, regulation))
    f = clip01("prediction")
    b = optimal_bid(f, "spot_price", "up_price", "down_price")
    s = settle(b["bid"], "actual", "spot_price", "up_price", "down_price")
    pf = optimal_bid(clip01("actual"), "spot_price", "up_price", "down_price")
    hourly = rows.select("site_id", "hour_utc", s["revenue"].alias("revenue"), pf["objective"].alias("objective"))
    return summarise_revenue(hourly)


def model_revenue_ranking(forecasts: DataFrame, readings: DataFrame, spot: DataFrame, regulation: DataFrame) -> DataFrame:
    """Rank the forecasting models of each site by the revenue of their bids, ties by name.

    ``forecasts`` is the long table of ``forecasting.model_forecasts``. Only hours with a
    forecast of every model, an output and all prices count, so all models
    are compared on the same hours. ``mse`` is that of the forecasts before clipping.
    """
    models = forecasts.agg(F.count_distinct("model").alias("models"))
    predictions = F.collect_list(F.struct("model", "prediction")).alias("p")  # one per model
    hours = (forecasts.groupBy("site_id", "hour_utc").agg(predictions).crossJoin(F.broadcast(models)).filter(F.size("p") == F.col("models"))
             .join(hourly_power(readings).select("site_id", "hour_utc", "price_area", "actual"), ["site_id", "hour_utc"])
             .join(price_table(spot, regulation), ["price_area", "hour_utc"]).dropna(subset=["actual", *_PRICES]))
    rows = hours.select("site_id", "hour_utc", "actual", *_PRICES, F.inline("p"))
    bid = optimal_bid(clip01("prediction"), *_PRICES)["bid"]
    sums = (rows.select("site_id", "model", ((F.col("prediction") - F.col("actual")) ** 2).alias("error"), settle(bid, "actual", *_PRICES)["revenue"].alias("revenue"),
                        optimal_bid(clip01("actual"), *_PRICES)["objective"].alias("foresight"))
            .groupBy("site_id", "model").agg(F.count("*").alias("hours"), F.avg("error").alias("mse"), F.sum("revenue").alias("revenue"), F.sum("foresight").alias("foresight")))
    order = Window.partitionBy("site_id").orderBy(F.desc("revenue"), "model")  # a handful of models per site
    return sums.select("*", F.when(F.col("foresight") != 0, F.col("revenue") / F.col("foresight")).alias("ratio"), F.row_number().over(order).alias("rank"))


def model_revenue_job(readings: DataFrame, obs: DataFrame, spot: DataFrame, regulation: DataFrame, forecasts_path: str, ranking_path: str) -> None:
    """Write the forecasts of all models as one table, and the ranking made from it."""
    write_table(model_forecasts(readings, obs), forecasts_path, partition_by=["model"])
    saved = readings.sparkSession.read.parquet(forecasts_path)
    write_table(model_revenue_ranking(saved, readings, spot, regulation), ranking_path)


# --------------------------------------------------------------------------- shared table of models and bids

#: Hours that are left out for every site: the spot price of this one is always missing.
EXCLUDED = (dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc),)


def excluded_hours(readings: DataFrame, spot: DataFrame, exclude: tuple[dt.datetime, ...] = EXCLUDED) -> DataFrame:
    """Each site's hours to leave out, with the reason: listed, or no usable reading (absent or null)."""
    listed = hourly_power(readings).select("site_id").distinct().withColumn("hour_utc", F.explode(F.array(*[F.lit(h) for h in exclude]).cast("array<timestamp>")))
    return listed.withColumn("reason", F.lit("listed")).unionByName(missing_power_hours(readings, spot))


def trading_dataset(readings: DataFrame, obs: DataFrame, spot: DataFrame, regulation: DataFrame, exclude: tuple[dt.datetime, ...] = EXCLUDED) -> DataFrame:
    """Features, output and prices of the same hour, without the excluded hours. Everything is matched by hour, never by position."""
    areas = hourly_power(readings).select("site_id", "hour_utc", "price_area")
    return (wind_features(readings, obs).select("site_id", "hour_utc", "actual", *FEATURES).join(areas, ["site_id", "hour_utc"])
            .join(price_table(spot, regulation), ["price_area", "hour_utc"])
            .join(excluded_hours(readings, spot, exclude), ["site_id", "hour_utc"], "left_anti")
            .select("site_id", "hour_utc", "price_area", "actual", *FEATURES, *_PRICES))


def trading_dataset_job(readings: DataFrame, obs: DataFrame, spot: DataFrame, regulation: DataFrame, data_path: str, excluded_path: str) -> None:
    """Write the dataset partitioned by site, and the excluded hours with their reason."""
    write_table(trading_dataset(readings, obs, spot, regulation), data_path, partition_by=["site_id"])
    write_table(excluded_hours(readings, spot), excluded_path)
