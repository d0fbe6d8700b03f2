"""Plain SQL (DuckDB dialect) stating the results of the final tables of the streaming ingest jobs."""

from kestrel.plans.wind_sql import HOURLY_POWER_SQL

#: the ingested hourly table: the hourly power series without its reading count
POWER_STREAM_INGEST_SQL = f"""
SELECT site_id, hour_utc, price_area, station_id, actual FROM ({HOURLY_POWER_SQL})
"""

#: daily DKK totals per sender over distinct transactions
TRANSFER_STREAM_TOTALS_SQL = """
WITH t AS (SELECT * FROM bank_transfers QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT account_from, CAST(transaction_timestamp AS DATE) AS day, count(*) AS transfers,
       CAST(sum(amount * exchange_rate) AS DECIMAL(38,4)) AS amount_dkk
FROM t WHERE account_from IS NOT NULL GROUP BY ALL
"""
