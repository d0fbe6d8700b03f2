"""Plain SQL (DuckDB dialect) stating the results of the wind and market jobs.

Each constant states, in plain SQL over the raw tables registered as views,
what the matching Spark job returns. Tests run both and compare; the SQL is
deliberately naive (whole-series windows, self-joins) because it is a
statement of the result, not a plan.
"""

_PERIOD = ("TIMESTAMPTZ '2021-01-01 00:00:00+00:00'", "TIMESTAMPTZ '2022-12-31 21:00:00+00:00'")

#: readings with their UTC hour, null where date or time does not parse
_PARSED_POWER = """
  SELECT *, try_strptime(reading_date || ' ' || reading_time || ' +00:00', '%Y-%m-%d %H:%M %z') AS hour_utc
  FROM power_readings
"""

#: first reading per site and hour in the study period
HOURLY_POWER_SQL = f"""
WITH p AS ({_PARSED_POWER}),
r AS (
  SELECT site_id, hour_utc, price_area, station_id, actual,
         row_number() OVER (PARTITION BY site_id, hour_utc ORDER BY file_row) AS rn,
         count(*) OVER (PARTITION BY site_id, hour_utc) AS n_readings
  FROM p WHERE hour_utc BETWEEN {_PERIOD[0]} AND {_PERIOD[1]})
SELECT site_id, hour_utc, price_area, station_id, actual, n_readings FROM r WHERE rn = 1
"""

#: readings that repeat a site and hour seen earlier in file order
DUPLICATE_POWER_HOURS_SQL = f"""
WITH p AS ({_PARSED_POWER}),
r AS (
  SELECT site_id, hour_utc, file_row, actual,
         row_number() OVER (PARTITION BY site_id, hour_utc ORDER BY file_row) AS occurrence,
         first_value(actual) OVER (PARTITION BY site_id, hour_utc ORDER BY file_row
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_actual
  FROM p WHERE hour_utc IS NOT NULL)
SELECT site_id, hour_utc, file_row, actual, CAST(occurrence AS INTEGER) AS occurrence,
       actual IS NOT DISTINCT FROM first_actual AS same_value
FROM r WHERE occurrence >= 2
"""

#: priced hours of the site's area with no reading or a null reading
MISSING_POWER_HOURS_SQL = f"""
WITH h AS ({HOURLY_POWER_SQL}),
sites AS (SELECT DISTINCT site_id, price_area FROM h),
ah AS (SELECT DISTINCT price_area, hour_utc FROM spot_prices
       WHERE hour_utc BETWEEN {_PERIOD[0]} AND {_PERIOD[1]})
SELECT s.site_id, ah.hour_utc, CASE WHEN h.site_id IS NULL THEN 'absent' ELSE 'null' END AS reason
FROM sites s JOIN ah ON s.price_area = ah.price_area
LEFT JOIN h ON h.site_id = s.site_id AND h.hour_utc = ah.hour_utc
WHERE h.site_id IS NULL OR h.actual IS NULL
"""

#: quantiles of the previous 168 rows per site, current excluded
TRAILING_POWER_QUANTILES_SQL = f"""
WITH h AS ({HOURLY_POWER_SQL}),
q AS (
  SELECT site_id, hour_utc, actual,
         quantile_cont(actual, [0.05, 0.5, 0.95]) OVER w AS qs,
         row_number() OVER (PARTITION BY site_id ORDER BY hour_utc) AS rn
  FROM h WINDOW w AS (PARTITION BY site_id ORDER BY hour_utc ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING))
SELECT site_id, hour_utc, actual,
       CASE WHEN rn = 1 THEN actual ELSE qs[1] END AS q05,
       CASE WHEN rn = 1 THEN actual ELSE qs[2] END AS q50,
       CASE WHEN rn = 1 THEN actual ELSE qs[3] END AS q95
FROM q
"""

_KNOWN = ["mean_wind_speed", "max_wind_speed_3sec", "mean_pressure", "temp_mean", "humidity_mean",
          "wind_dir_mean", "precip_sum", "cloud_cover_mean", "radiation_sum", "temp_max"]

#: hourly weather pivoted to one column per known parameter
WEATHER_HOURLY_SQL = """
WITH w AS (
  SELECT station_id, try_strptime(obs_from, '%Y-%m-%dT%H:%M:%S%z') AS hour_utc, parameter_id, obs_id, value
  FROM weather_obs
  WHERE time_resolution = 'hour' AND parameter_id IN ({params})),
v AS (
  SELECT station_id, hour_utc, parameter_id,
         arg_min(value, obs_id) FILTER (WHERE value IS NOT NULL) AS value
  FROM w WHERE hour_utc IS NOT NULL GROUP BY ALL)
SELECT station_id, hour_utc, {cols}
FROM v GROUP BY station_id, hour_utc
""".format(params=", ".join(f"'{p}'" for p in _KNOWN),
           cols=", ".join(f"CAST(max(value) FILTER (WHERE parameter_id = '{p}') AS DOUBLE) AS {p}" for p in _KNOWN))

_FEATS = ["q05", "q50", "q95", "wind_speed", "wind_gust", "pressure"]

#: feature table: quantiles and weather joined, per-site min-max scaled, calendar parts in UTC
WIND_FEATURES_SQL = """
WITH q AS ({quant}),
h AS ({hourly}),
w AS ({weather}),
j AS (
  SELECT q.site_id, q.hour_utc, q.actual, q.q05, q.q50, q.q95,
         w.mean_wind_speed AS wind_speed, w.max_wind_speed_3sec AS wind_gust, w.mean_pressure AS pressure
  FROM q JOIN h ON q.site_id = h.site_id AND q.hour_utc = h.hour_utc
  JOIN w ON w.station_id = h.station_id AND w.hour_utc = q.hour_utc),
t AS (SELECT *, timezone('UTC', hour_utc) AS wall FROM j)
SELECT site_id, hour_utc,
       CAST(year(wall) AS INTEGER) AS year, CAST(month(wall) AS INTEGER) AS month,
       CAST(day(wall) AS INTEGER) AS day, CAST(hour(wall) AS INTEGER) AS hour,
       CAST(floor((month(wall) % 12) / 3) + 1 AS INTEGER) AS season,
       actual, {scaled}
FROM t
""".format(quant=TRAILING_POWER_QUANTILES_SQL, hourly=HOURLY_POWER_SQL, weather=WEATHER_HOURLY_SQL,
           scaled=", ".join(
               f"CASE WHEN {c} IS NULL THEN NULL "
               f"WHEN max({c}) OVER (PARTITION BY site_id) = min({c}) OVER (PARTITION BY site_id) THEN 0.0 "
               f"ELSE ({c} - min({c}) OVER (PARTITION BY site_id)) / "
               f"(max({c}) OVER (PARTITION BY site_id) - min({c}) OVER (PARTITION BY site_id)) END AS {c}"
               for c in _FEATS))

#: lags 1-3 of the scaled features within each site, 0 where missing
LAG_FEATURES_SQL = """
WITH f AS ({feats})
SELECT site_id, hour_utc, {lags} FROM f
""".format(feats=WIND_FEATURES_SQL, lags=", ".join(
    f"coalesce(lag({c}, {k}) OVER (PARTITION BY site_id ORDER BY hour_utc), 0.0) AS {c}_lag{k}"
    for c in _FEATS for k in (1, 2, 3)))

#: spot, up and down prices per area and hour in the study period
PRICE_TABLE_SQL = f"""
WITH s AS (
  SELECT price_area, hour_utc, min(spot_price_eur) AS spot_price FROM spot_prices
  WHERE hour_utc BETWEEN {_PERIOD[0]} AND {_PERIOD[1]} GROUP BY ALL),
r AS (
  SELECT price_area, direction, try_strptime(start_time_utc || ' +00:00', '%d/%m/%Y %H.%M %z') AS hour_utc,
         price_eur FROM regulation_prices),
u AS (SELECT price_area, hour_utc, min(price_eur) AS up_price FROM r WHERE direction = 'up' GROUP BY ALL),
d AS (SELECT price_area, hour_utc, min(price_eur) AS down_price FROM r WHERE direction = 'down' GROUP BY ALL)
SELECT s.price_area, s.hour_utc, s.spot_price, u.up_price, d.down_price
FROM s JOIN u USING (price_area, hour_utc) JOIN d USING (price_area, hour_utc)
"""


def _bid_sql(rhs: str) -> str:
    """Optimal bid, up and down for right-hand side ``rhs`` (knapsack fill by price rank)."""
    total = f"(({rhs}) + 1)"
    rank_up = "(CAST(spot_price > up_price AS INT) + CAST(down_price > up_price AS INT))"
    rank_spot = "(CAST(up_price >= spot_price AS INT) + CAST(down_price > spot_price AS INT))"
    rank_down = "(CAST(up_price >= down_price AS INT) + CAST(spot_price >= down_price AS INT))"

    def fill(rank: str) -> str:
        return f"least(greatest({total} - {rank}, 0.0), 1.0)"

    return f"{fill(rank_spot)} AS bid, {fill(rank_up)} - 1 AS up, {fill(rank_down)} AS down"


_CLIP = "CASE WHEN {x} < 0 THEN 0.0 WHEN {x} > 1 THEN 1.0 ELSE {x} END"

#: perfect-foresight bids per site and hour
PERFECT_FORESIGHT_BIDS_SQL = f"""
WITH h AS ({HOURLY_POWER_SQL}),
p AS ({PRICE_TABLE_SQL}),
j AS (
  SELECT h.site_id, h.hour_utc, {_CLIP.format(x='h.actual')} AS f, spot_price, up_price, down_price
  FROM h JOIN p ON p.price_area = h.price_area AND p.hour_utc = h.hour_utc
  WHERE h.actual IS NOT NULL AND spot_price IS NOT NULL AND up_price IS NOT NULL AND down_price IS NOT NULL),
b AS (SELECT *, {_bid_sql('f')} FROM j)
SELECT site_id, hour_utc, f AS forecast, bid, up, down,
       bid * spot_price + up * up_price + down * down_price AS objective
FROM b
"""

_MEDIAN_ROWS = f"""
  SELECT q.site_id, q.hour_utc, q.actual, q.q50, p.spot_price, p.up_price, p.down_price
  FROM ({TRAILING_POWER_QUANTILES_SQL}) q
  JOIN (SELECT DISTINCT site_id, price_area FROM ({HOURLY_POWER_SQL})) s ON s.site_id = q.site_id
  JOIN ({PRICE_TABLE_SQL}) p ON p.price_area = s.price_area AND p.hour_utc = q.hour_utc
  WHERE q.hour_utc > (SELECT min(hour_utc) FROM ({HOURLY_POWER_SQL}) x WHERE x.site_id = q.site_id)
    AND q.q50 IS NOT NULL AND q.actual IS NOT NULL
    AND p.spot_price IS NOT NULL AND p.up_price IS NOT NULL AND p.down_price IS NOT NULL
"""

#: trailing-median bids settled against the actual output
MEDIAN_BID_SETTLEMENT_SQL = f"""
WITH m AS ({_MEDIAN_ROWS}),
b AS (SELECT *, {_bid_sql(_CLIP.format(x='q50'))}, {_CLIP.format(x='q50')} AS forecast FROM m)
SELECT site_id, hour_utc, forecast, bid,
       CASE WHEN actual - bid < 0 THEN actual - bid ELSE 0.0 END AS up,
       CASE WHEN actual - bid > 0 THEN actual - bid ELSE 0.0 END AS down,
       bid * spot_price + (CASE WHEN actual - bid < 0 THEN actual - bid ELSE 0.0 END) * up_price
         + (CASE WHEN actual - bid > 0 THEN actual - bid ELSE 0.0 END) * down_price AS revenue
FROM b
"""

#: per-site revenue of trailing-median bids against perfect foresight
MEDIAN_BID_BACKTEST_SQL = f"""
WITH s AS ({MEDIAN_BID_SETTLEMENT_SQL}),
f AS ({PERFECT_FORESIGHT_BIDS_SQL}),
a AS (
  SELECT s.site_id, count(*) AS hours,
         sum(CAST(s.revenue AS DECIMAL(28,8))) AS rev, sum(CAST(f.objective AS DECIMAL(28,8))) AS obj
  FROM s JOIN f USING (site_id, hour_utc) GROUP BY s.site_id)
SELECT site_id, hours, CAST(rev AS DOUBLE) AS revenue, CAST(obj AS DOUBLE) AS foresight,
       CASE WHEN obj <> 0 THEN CAST(rev AS DOUBLE) / CAST(obj AS DOUBLE) END AS ratio
FROM a
"""

#: bids for right-hand side 2*actual - forecast, with feasibility
ERROR_ADJUSTED_BIDS_SQL = f"""
WITH m AS ({_MEDIAN_ROWS}),
r AS (SELECT *, 2 * actual - {_CLIP.format(x='q50')} AS rhs FROM m),
b AS (SELECT *, rhs BETWEEN -1 AND 2 AS feasible, {_bid_sql('rhs')} FROM r)
SELECT site_id, hour_utc, rhs, feasible,
       CASE WHEN feasible THEN bid END AS bid, CASE WHEN feasible THEN up END AS up,
       CASE WHEN feasible THEN down END AS down,
       CASE WHEN feasible THEN bid * spot_price + up * up_price + down * down_price END AS objective
FROM b
"""

#: ten equal-width bins of hourly output per site
POWER_HISTOGRAM_SQL = f"""
WITH h AS (SELECT site_id, actual FROM ({HOURLY_POWER_SQL}) WHERE actual IS NOT NULL),
r AS (SELECT site_id, min(actual) AS lo0, max(actual) AS hi0 FROM h GROUP BY site_id),
g AS (SELECT site_id, CASE WHEN lo0 < hi0 THEN lo0 ELSE lo0 - 0.5 END AS lo,
             CASE WHEN lo0 < hi0 THEN hi0 ELSE hi0 + 0.5 END AS hi, lo0 = hi0 AS c FROM r),
b AS (SELECT h.site_id, CASE WHEN c THEN 5 ELSE least(9, CAST(floor((actual - lo) / ((hi - lo) / 10)) AS INT)) END AS bin
      FROM h JOIN g USING (site_id)),
k AS (SELECT site_id, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT g.site_id, CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 10) AS lower,
       CASE WHEN i = 9 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 10) END AS upper,
       coalesce(k.n, 0) AS count
FROM g CROSS JOIN range(10) t(i) LEFT JOIN k ON k.site_id = g.site_id AND k.bin = i
"""

_CORR_COLS = ["actual", *_FEATS]

#: pairwise Pearson correlation of target and features per site
FEATURE_CORRELATION_SQL = "WITH f AS ({feats})\n".format(feats=WIND_FEATURES_SQL) + "\nUNION ALL\n".join(
    f"""SELECT site_id, '{a}' AS column_a, '{b}' AS column_b,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN corr({a}, {b}) END AS r
FROM f GROUP BY site_id"""
    for i, a in enumerate(_CORR_COLS) for b in _CORR_COLS[i + 1:])

#: monthly revenue of all sites of an area as one portfolio, and of each site alone
PORTFOLIO_SETTLEMENT_SQL = f"""
WITH s AS ({MEDIAN_BID_SETTLEMENT_SQL}),
h AS (
  SELECT p.price_area, s.hour_utc, sum(s.bid) AS bid, sum(p.actual) AS actual, sum(s.revenue) AS revenue
  FROM s JOIN ({HOURLY_POWER_SQL}) p USING (site_id, hour_utc) GROUP BY ALL)
SELECT price_area, CAST(date_trunc('month', hour_utc) AS DATE) AS month, count(*) AS hours, sum(revenue) AS site_revenue,
       sum(bid * spot_price + least(actual - bid, 0) * up_price + greatest(actual - bid, 0) * down_price) AS pooled_revenue
FROM h JOIN ({PRICE_TABLE_SQL}) USING (price_area, hour_utc) GROUP BY ALL
"""
