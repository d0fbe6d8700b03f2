"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps column types
stable across exports, lets Parquet prune columns and push filters, and makes
a changed export fail loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _NTZ, _DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMOTIONS = [
    "upset", "hostile", "alert", "ashamed", "inspired", "nervous",
    "determined", "attentive", "afraid", "active", "frustrated",
]
LOAD_COLUMNS = [f"load_{i:02d}" for i in range(1, 26)]
GEN_COLUMNS = [f"gen_{i:02d}" for i in range(1, 21)]
LINE_COLUMNS = [f"line_{i:02d}" for i in range(1, 31)]

SCHEMAS: dict[str, T.StructType] = {
    "power_readings": _schema(
        ("site_id", _L), ("price_area", _S), ("station_id", _L), ("file_row", _L),
        ("reading_date", _S), ("reading_time", _S), ("actual", _D),
    ),
    "weather_obs": _schema(
        ("obs_id", _L), ("station_id", _L), ("parameter_id", _S),
        ("time_resolution", _S), ("obs_from", _S), ("value", _D),
    ),
    "spot_prices": _schema(
        ("hour_utc", _TS), ("hour_dk", _NTZ), ("price_area", _S),
        ("spot_price_dkk", _D), ("spot_price_eur", _D),
    ),
    "regulation_prices": _schema(
        ("price_area", _S), ("direction", _S), ("start_time_utc", _S), ("price_eur", _D),
    ),
    "grid_scenarios": _schema(
        ("scenario_id", _L), ("step", _I),
        *[(c, _D) for c in LOAD_COLUMNS + GEN_COLUMNS + LINE_COLUMNS],
    ),
    "sensor_samples": _schema(
        ("file_path", _S), ("row_index", _L), ("value", _D), ("time", _NTZ),
    ),
    "phase_surveys": _schema(
        ("file_path", _S), ("row_index", _L), ("answered_at", _NTZ), ("puzzle_code", _S),
        ("device_serial", _S), ("comment", _S), *[(e, _I) for e in EMOTIONS],
    ),
    "team_roster": _schema(
        ("session", _S), ("row_index", _L), ("participant_id", _S), ("puzzler", _I),
    ),
    "account_types": _schema(
        ("account_type_id", _S), ("account_type_name", _S),
        ("credit_limit", T.DecimalType(15, 2)), ("interest", T.DecimalType(7, 5)),
    ),
    "currency_rates": _schema(
        ("currency", _S), ("commission", T.DecimalType(6, 3)), ("rate", T.DecimalType(16, 8)),
    ),
    "bank_accounts": _schema(
        ("account_id", _S), ("account_name", _S), ("currency", _S),
        ("standing", T.DecimalType(15, 2)), ("open_date", _DATE),
        ("account_type_id", _S), ("customer_cpr", _S),
    ),
    "bank_transfers": _schema(
        ("transaction_id", _S), ("account_from", _S), ("account_to", _S),
        ("transaction_timestamp", _NTZ), ("recorded_at", _TS),
        ("amount", T.DecimalType(10, 2)), ("exchange_rate", T.DecimalType(10, 2)),
    ),
    "bank_register": _schema(
        ("record_id", _L), ("kind", _S), ("name", _S), ("zip_code", _S), ("country", _S),
        ("branch_id", _L), ("brand_id", _L), ("category_id", _L),
        ("employee", _schema(("first_name", _S), ("last_name", _S), ("job_title", _S), ("salary", T.DecimalType(10, 2)),
                             ("employment_date", _DATE), ("email", _S))),
        ("limits", _schema(("daily_amount", T.DecimalType(8, 2)), ("daily_transactions", _I),
                           ("monthly_amount", T.DecimalType(10, 2)), ("transaction_amount", T.DecimalType(8, 2)))),
    ),
    "bank_customers": _schema(
        ("customer_cpr", _S), ("first_name", _S), ("last_name", _S), ("title", _S), ("branch_id", _L), ("employee_id", _L),
    ),
    "cards": _schema(("card_number", _L), ("expiration_date", _DATE), ("card_type_id", _L), ("account_id", _S)),
    "loans": _schema(
        ("loan_id", _L), ("initial_amount", T.DecimalType(15, 2)), ("loan_amount", T.DecimalType(15, 2)),
        ("start_date", _DATE), ("end_date", _DATE), ("currency", _S), ("interest_rate", T.DecimalType(7, 5)),
        ("is_variable_interest", T.BooleanType()), ("customer_cpr", _S),
        ("payments", T.ArrayType(_schema(("account_id", _S), ("payment_timestamp", _NTZ), ("amount", T.DecimalType(15, 2))))),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
