"""The whole bank as one consistent state: schema checks, loading raw tables, and deletes with their consequences.

Loans list their payments; here payments are rows of their own (``loan_payments``), and
the register is split into its kinds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators import rules as R
from kestrel.operators.references import EMPTIED, REMOVED, Reference, settle
from kestrel.plans.cards import records
from kestrel.sources.files import write_table

KINDS = ("city", "branch", "employee", "card_brand", "card_category", "card_type")
REFERENCES = [
    Reference("branch", ("zip_code", "country"), "city", ("zip_code", "country"), cascade=True),
    Reference("loan_payments", ("loan_id",), "loans", ("loan_id",), cascade=True),
    Reference("loan_payments", ("account_id",), "bank_accounts", ("account_id",), cascade=True),
    Reference("employee", ("branch_id",), "branch", ("record_id",)),
    Reference("card_type", ("brand_id",), "card_brand", ("record_id",)),
    Reference("card_type", ("category_id",), "card_category", ("record_id",)),
    Reference("bank_customers", ("branch_id",), "branch", ("record_id",)),
    Reference("bank_customers", ("employee_id",), "employee", ("record_id",)),
    Reference("bank_accounts", ("currency",), "currency_rates", ("currency",)),
    Reference("bank_accounts", ("account_type_id",), "account_types", ("account_type_id",)),
    Reference("bank_accounts", ("customer_cpr",), "bank_customers", ("customer_cpr",)),
    Reference("cards", ("card_type_id",), "card_type", ("record_id",)),
    Reference("cards", ("account_id",), "bank_accounts", ("account_id",)),
    Reference("loans", ("currency",), "currency_rates", ("currency",)),
    Reference("loans", ("customer_cpr",), "bank_customers", ("customer_cpr",)),
    Reference("bank_transfers", ("account_from",), "bank_accounts", ("account_id",)),
    Reference("bank_transfers", ("account_to",), "bank_accounts", ("account_id",)),
]
#: Keys that only one record may have.
UNIQUE = {"bank_accounts": ["account_id"], "cards": ["card_number", "expiration_date"], "loan_payments": ["loan_id", "account_id", "payment_timestamp"]}
ROW_KEYS = {"bank_customers": ["customer_cpr"], "account_types": ["account_type_id"], "currency_rates": ["currency"], "loans": ["loan_id"],
            "bank_transfers": ["transaction_id"]} | UNIQUE | {kind: ["record_id"] for kind in KINDS}


def loan_payments(loans: DataFrame) -> DataFrame:
    """One row per payment that a loan lists."""
    return loans.select("loan_id", F.explode("payments").alias("p")).select("loan_id", "p.*")


def row_key(df: DataFrame, columns: list[str]) -> Column:
    """The columns joined by "|", with null as empty text and timestamps to the microsecond."""
    def text(c: str) -> Column:
        plain = F.col(c).cast("string")
        if dict(df.dtypes)[c].startswith("timestamp"):  # always with six decimals
            plain = F.rpad(F.when(F.contains(plain, F.lit(".")), plain).otherwise(F.concat(plain, F.lit("."))), 26, "0")
        return F.coalesce(plain, F.lit(""))

    return F.concat_ws("|", *[text(c) for c in columns])


# --------------------------------------------------------------------------- schema check

def checked_tables(cards: DataFrame, loans: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Cards, payments, customers and loans with the schema rules that each row breaks."""
    return {
        "cards": R.check_rows(cards, unique=UNIQUE["cards"]),
        "loan_payments": R.check_rows(loan_payments(loans), unique=UNIQUE["loan_payments"]),
        "bank_customers": R.check_rows(customers, rules=[R.allowed_values("title", ["Mr.", "Ms."])]),
        "loans": R.check_rows(loans, rules=[R.fits_decimal("interest_rate", 3, 3)]),
    }


def schema_violations(checked: dict[str, DataFrame]) -> DataFrame:
    """One row per table, rule and key that breaks it, with the number of rows that have the key."""
    parts = [R.violations(df, name, row_key(df, ROW_KEYS[name])) for name, df in checked.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def schema_check_job(cards: DataFrame, loans: DataFrame, customers: DataFrame, clean_root: str, quarantine_root: str) -> None:
    """Write the rows that break a rule, with the rules, to quarantine tables, and all others as clean tables."""
    for name, df in checked_tables(cards, loans, customers).items():
        write_table(df.filter(F.size(R.BROKEN) > 0), f"{quarantine_root}/{name}")
        write_table(df.filter(F.size(R.BROKEN) == 0).drop(R.BROKEN), f"{clean_root}/{name}")


# --------------------------------------------------------------------------- one consistent state

def split_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw tables with the register split by kind and payments as rows of their own."""
    out = {name: df for name, df in raw.items() if name not in ("bank_register", "loans")}
    return out | {kind: records(raw["bank_register"], kind) for kind in KINDS} | {"loans": raw["loans"].drop("payments"), "loan_payments": loan_payments(raw["loans"])}


def load_bank(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Settle the raw tables: exact repeats become one record, other records that share a key go, and no reference dangles."""
    tables = split_tables(raw)
    for name, key in UNIQUE.items():
        checked = R.check_rows(tables[name].distinct(), unique=key, duplicate="duplicate")
        tables[name] = checked.withColumn(REMOVED, F.get(R.BROKEN, F.lit(0))).drop(R.BROKEN)
    tables["bank_transfers"] = tables["bank_transfers"].distinct()
    return settle(tables, REFERENCES, orphans=True)


def delete_rows(raw: dict[str, DataFrame], deleted: dict[str, Column]) -> dict[str, DataFrame]:
    """Delete the rows that meet a table's condition, with everything that has to go with them."""
    tables = split_tables(raw)
    for name, condition in deleted.items():
        tables[name] = tables[name].withColumn(REMOVED, F.when(condition, "deleted"))
    return settle(tables, REFERENCES)


def changes(settled: dict[str, DataFrame]) -> DataFrame:
    """List removed records and emptied references: table_name, row_key, reason, removed and the number of records."""
    out = None
    for name, df in settled.items():
        lost = F.when(F.col(REMOVED).isNotNull(), F.array(REMOVED)).otherwise(F.col(EMPTIED))
        part = (df.select(F.lit("bank_register" if name in KINDS else name).alias("table_name"), row_key(df, ROW_KEYS[name]).alias("row_key"),
                          F.explode(lost).alias("reason"), F.col(REMOVED).isNotNull().alias("removed"))
                .groupBy("table_name", "row_key", "reason", "removed").agg(F.count("*").alias("records")))
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "row_key", "reason", "removed", "records")


def load_job(raw: dict[str, DataFrame], root: str, removed_root: str) -> None:
    """Write the settled tables, with the register whole and payments inside their loans, and the removed records with their reason."""
    settled = load_bank(raw)
    kept = {name: df.filter(F.col(REMOVED).isNull()).drop(REMOVED, EMPTIED) for name, df in settled.items()}
    register = kept[KINDS[0]]
    for kind in KINDS[1:]:
        register = register.unionByName(kept[kind])
    payment = F.struct("account_id", "payment_timestamp", "amount")
    payments = kept["loan_payments"].groupBy("loan_id").agg(F.sort_array(F.collect_list(payment)).alias("payments"))
    loans = kept["loans"].join(payments, "loan_id", "left")
    loans = loans.withColumn("payments", F.coalesce("payments", F.array().cast(loans.schema["payments"].dataType)))
    whole = {name: df for name, df in kept.items() if name not in (*KINDS, "loan_payments", "loans")} | {"bank_register": register, "loans": loans}
    for name, df in whole.items():
        write_table(df.select(*raw[name].columns), f"{root}/{name}.parquet")
    for name, df in settled.items():
        write_table(df.filter(F.col(REMOVED).isNotNull()).drop(EMPTIED), f"{removed_root}/{name}")
