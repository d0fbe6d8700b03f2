"""Wind trading data preparation: hourly power, weather, prices and the feature table.

Each function takes DataFrames of the raw tables and returns a DataFrame, so
callers can chain them into one plan. The ``*_job`` functions read the raw
tables with declared schemas, count rejected rows and write the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timefn import (
    season, utc_calendar_parts, utc_date, utc_from_date_time, utc_from_day_month,
    utc_from_iso_offset, utc_instant,
)
from kestrel.operators.scaling import minmax_scale
from kestrel.operators.series import (
    dedup_first, duplicate_flags, histogram, lag_features,
    trailing_quantiles,
)
from kestrel.sources.files import write_table
from kestrel.sources.tables import read_table

#: study period of the wind trading work, both ends inclusive (UTC)
PERIOD_START = (2021, 1, 1, 0)
PERIOD_END = (2022, 12, 31, 21)

#: weather parameters that become columns, matched exactly
KNOWN_PARAMETERS = [
    "mean_wind_speed", "max_wind_speed_3sec", "mean_pressure", "temp_mean", "humidity_mean",
    "wind_dir_mean", "precip_sum", "cloud_cover_mean", "radiation_sum", "temp_max",
]
#: the six scaled model features of the feature table, in order
FEATURES = ["q05", "q50", "q95", "wind_speed", "wind_gust", "pressure"]


def in_period(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.between(utc_instant(*PERIOD_START), utc_instant(*PERIOD_END))


# --------------------------------------------------------------------------- power

def parse_power(readings: DataFrame) -> DataFrame:
    """Add ``hour_utc`` (date plus time read as UTC); null when either part does not parse."""
    return readings.withColumn("hour_utc", utc_from_date_time("reading_date", "reading_time"))


def hourly_power(readings: DataFrame) -> DataFrame:
    """One row per site and UTC hour in the study period: the reading with the lowest file_row.

    Exact repeats, the second copy of a clock-change hour and late corrections
    all lose to the first export row. ``n_readings`` counts every input row.
    """
    parsed = (parse_power(readings)
              .filter(F.col("hour_utc").isNotNull() & in_period("hour_utc"))
              .select("site_id", "hour_utc", "file_row", "price_area", "station_id", "actual"))
    first = dedup_first(parsed, ["site_id", "hour_utc"], "file_row", count_as="n_readings")
    return first.select("site_id", "hour_utc", "price_area", "station_id", "actual",
                        F.col("n_readings").cast("long"))


def hourly_power_job(spark: SparkSession, raw_root: str, out_path: str) -> dict[str, int]:
    """Read the export with its declared schema, count unparseable rows, write the series by site."""
    readings = read_table(spark, raw_root, "power_readings")
    rejected = parse_power(readings).filter(F.col("hour_utc").isNull()).count()
    out = hourly_power(readings)
    write_table(out, out_path, partition_by=["site_id"])
    return {"rejected_rows": rejected}


def duplicate_power_hours(readings: DataFrame) -> DataFrame:
    """Every reading that repeats a site and hour seen earlier in the export (whole table)."""
    parsed = parse_power(readings).filter(F.col("hour_utc").isNotNull())
    flagged = duplicate_flags(parsed.select("site_id", "hour_utc", "file_row", "actual"),
                              ["site_id", "hour_utc"], "file_row", "actual")
    return flagged.select("site_id", "hour_utc", "file_row", "actual", "occurrence", "same_value")


def area_hours(spot: DataFrame) -> DataFrame:
    """Distinct hours with a spot price per area inside the study period."""
    return (spot.filter(in_period("hour_utc"))
            .select("price_area", "hour_utc").distinct())


def missing_power_hours(readings: DataFrame, spot: DataFrame) -> DataFrame:
    """Hours where the site's market has a price but the site has no usable reading.

    The area-hour table is bounded by the number of areas times the hours of
    the study period (a fixed reference calendar), so it is broadcast; the
    site-by-hour grid is then matched to the readings on a high-cardinality key.
    """
    power = hourly_power(readings)
    sites = power.select("site_id", "price_area").distinct()
    expected = sites.join(F.broadcast(area_hours(spot)), "price_area").select("site_id", "hour_utc")
    got = power.select("site_id", "hour_utc", "actual", F.lit(True).alias("_present"))
    return (expected.join(got, ["site_id", "hour_utc"], "left")
            .filter(F.col("actual").isNull())
            .select("site_id", "hour_utc",
                    F.when(F.col("_present"), F.lit("null")).otherwise(F.lit("absent")).alias("reason")))


def trailing_power_quantiles(readings: DataFrame, n: int = 168) -> DataFrame:
    """5%, 50% and 95% quantiles of the previous ``n`` hourly readings of each site."""
    power = hourly_power(readings).select("site_id", "hour_utc", "actual")
    return trailing_quantiles(power, "actual", "hour_utc", ["site_id"], n=n)


def power_histogram(readings: DataFrame, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of each site's hourly output, empty bins included."""
    return histogram(hourly_power(readings), "actual", ["site_id"], bins=bins)


def site_power_quantiles_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly approximate median and 95th percentile per site, exact count.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a huge site never gathers its values in one place. Relative
    rank error is at most ``1/accuracy``.
    """
    power = hourly_power(readings).filter(F.col("actual").isNotNull())
    month = F.trunc(utc_date("hour_utc"), "month")
    return (power.groupBy("site_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("actual", [0.5, 0.95], accuracy).alias("_p"))
            .select("site_id", "month", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95")))


# --------------------------------------------------------------------------- weather

def parse_weather(obs: DataFrame) -> DataFrame:
    return obs.withColumn("hour_utc", utc_from_iso_offset("obs_from"))


def weather_hourly(obs: DataFrame) -> DataFrame:
    """One row per station and UTC hour, one column per known parameter.

    Each cell holds the non-null value with the lowest ``obs_id``. The pivot
    values are listed, so Spark needs no extra pass to discover them.
    """
    hourly = (parse_weather(obs)
              .filter((F.col("time_resolution") == "hour") & F.col("hour_utc").isNotNull()
                      & F.col("parameter_id").isin(KNOWN_PARAMETERS))
              .select("station_id", "hour_utc", "parameter_id", "obs_id", "value"))
    picked = F.min_by(F.col("value"), F.when(F.col("value").isNotNull(), F.col("obs_id")))
    wide = hourly.groupBy("station_id", "hour_utc").pivot("parameter_id", KNOWN_PARAMETERS).agg(picked)
    return wide.select("station_id", "hour_utc", *[F.col(p).cast("double").alias(p) for p in KNOWN_PARAMETERS])


def weather_rejects(obs: DataFrame) -> DataFrame:
    """Rows whose ``obs_from`` does not parse."""
    return parse_weather(obs).filter(F.col("hour_utc").isNull())


# --------------------------------------------------------------------------- features

def wind_features(readings: DataFrame, obs: DataFrame) -> DataFrame:
    """Hourly feature table: trailing quantiles, scaled weather, calendar parts, unscaled target.

    Min-max scaling is per site over the site's output rows; constants scale to 0.
    """
    power = hourly_power(readings).select("site_id", "hour_utc", "station_id", "actual")
    quant = trailing_quantiles(power, "actual", "hour_utc", ["site_id"], n=168)
    weather = weather_hourly(obs).select(
        "station_id", "hour_utc",
        F.col("mean_wind_speed").alias("wind_speed"),
        F.col("max_wind_speed_3sec").alias("wind_gust"),
        F.col("mean_pressure").alias("pressure"),
    )
    joined = quant.join(weather, ["station_id", "hour_utc"])
    parts = utc_calendar_parts("hour_utc")
    joined = joined.withColumns(parts).withColumn("season", season("month"))
    scaled = minmax_scale(joined, FEATURES, by=["site_id"])
    return scaled.select("site_id", "hour_utc", "year", "month", "day", "hour", "season",
                         "actual", *FEATURES)


def wind_features_job(spark: SparkSession, raw_root: str, out_path: str) -> dict[str, int]:
    """Build the feature table from the raw sources and replace ``out_path`` whole, by site."""
    readings = read_table(spark, raw_root, "power_readings")
    obs = read_table(spark, raw_root, "weather_obs")
    bad = weather_rejects(obs).count()
    write_table(wind_features(readings, obs), out_path, partition_by=["site_id"])
    return {"weather_rows_unparsed": bad}


def model_rows(features: DataFrame) -> DataFrame:
    """Feature rows whose target and six features are all non-null."""
    cond = F.col("actual").isNotNull()
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def wind_lag_features(readings: DataFrame, obs: DataFrame) -> DataFrame:
    """Lags 1-3 (rows back within a site) of the six scaled features, 0 where none exists."""
    feats = wind_features(readings, obs).select("site_id", "hour_utc", *FEATURES)
    lagged = lag_features(feats, FEATURES, "hour_utc", ["site_id"])
    return lagged.select("site_id", "hour_utc", *[f"{c}_lag{k}" for c in FEATURES for k in (1, 2, 3)])


def feature_correlation(readings: DataFrame, obs: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of target and features per site, on pairwise-complete rows.

    Each row is exploded into its 21 (pair, x, y) cells and the co-moments are
    aggregated per (site, pair): four small aggregates that stay in generated
    code, combined map-side before the shuffle. Zero variance gives null.
    """
    cols = ["actual", *FEATURES]
    feats = wind_features(readings, obs)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    cells = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).alias("x"), F.col(b).alias("y"))
                      for i, (a, b) in enumerate(pairs)])
    long = (feats.select("site_id", F.explode(cells).alias("c"))
            .select("site_id", "c.pair", "c.x", "c.y")
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    g = long.groupBy("site_id", "pair").agg(F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"),
                                            F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    # pairs with no complete row still get a row with n = 0
    grid = (feats.select("site_id").distinct()
            .withColumn("pair", F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1)))))
    return (grid.join(g, ["site_id", "pair"], "left")
            .select("site_id", names[F.col("pair")]["a"].alias("column_a"), names[F.col("pair")]["b"].alias("column_b"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), r.alias("r")))


# --------------------------------------------------------------------------- prices

def price_table(spot: DataFrame, regulation: DataFrame, area: str | None = None) -> DataFrame:
    """Hourly spot, up and down prices per area in the study period (inner match of all three).

    Repeated or conflicting rows keep the smallest price. Regulation rows are
    folded into up and down columns with one conditional aggregate instead of
    two self-joins.
    """
    s = spot.filter(in_period("hour_utc"))
    r = (regulation.withColumn("hour_utc", utc_from_day_month("start_time_utc"))
         .filter(F.col("hour_utc").isNotNull() & in_period("hour_utc")))
    if area is not None:
        s, r = s.filter(F.col("price_area") == area), r.filter(F.col("price_area") == area)
    spot_h = s.groupBy("price_area", "hour_utc").agg(F.min("spot_price_eur").alias("spot_price"))
    is_up, is_down = F.col("direction") == "up", F.col("direction") == "down"
    reg_h = (r.filter(is_up | is_down).groupBy("price_area", "hour_utc")
             .agg(F.min(F.when(is_up, F.col("price_eur"))).alias("up_price"),
                  F.min(F.when(is_down, F.col("price_eur"))).alias("down_price"),
                  F.max(is_up.cast("int")).alias("_has_up"),
                  F.max(is_down.cast("int")).alias("_has_down"))
             .filter((F.col("_has_up") == 1) & (F.col("_has_down") == 1)))
    return (spot_h.join(reg_h, ["price_area", "hour_utc"])
            .select("price_area", "hour_utc", "spot_price", "up_price", "down_price"))


def price_table_job(spark: SparkSession, raw_root: str, out_path: str, area: str | None = None) -> None:
    spot = read_table(spark, raw_root, "spot_prices")
    reg = read_table(spark, raw_root, "regulation_prices")
    write_table(price_table(spot, reg, area), out_path, partition_by=["price_area"])
