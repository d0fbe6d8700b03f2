"""Card, loan, staff and whole-bank jobs against SQL, and on bank rows made up for the test (invented names and numbers)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from kestrel import jobs
from kestrel.operators.references import Reference, settle
from kestrel.plans import bank_state, banking_sql, cards
from kestrel.sources.tables import SCHEMAS

STATEMENTS = {"customer_exposure": banking_sql.CUSTOMER_EXPOSURE_SQL, "bank_schema_check": banking_sql.BANK_SCHEMA_CHECK_SQL,
              "loan_status": banking_sql.LOAN_STATUS_SQL, "high_limit_cards": banking_sql.HIGH_LIMIT_CARDS_SQL,
              "card_catalog": banking_sql.CARD_CATALOG_SQL, "cards_per_customer": banking_sql.CARDS_PER_CUSTOMER_SQL}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_equals_sql(spark, odd, name):
    assert assert_same(getattr(jobs, name)(spark, odd), odd, STATEMENTS[name]) > 0


def frame(spark, table, rows):
    """Rows given as dictionaries, with nulls for columns left out."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def bank(spark):
    """Zip code 1000 exists in two countries; branch 10 lies in the first, branch 11 in the second, branch 12 nowhere."""
    person = {"first_name": "A", "last_name": "B", "job_title": "student assistant IT", "salary": Decimal("180.00"), "employment_date": dt.date(2001, 1, 1), "email": None}
    when = dt.datetime(2022, 1, 1)
    pay = {"account_id": "A1", "payment_timestamp": when, "amount": Decimal("5.00")}
    register = [{"record_id": 1, "kind": "city", "zip_code": "1000", "country": "X"}, {"record_id": 2, "kind": "city", "zip_code": "1000", "country": "Y"},
                {"record_id": 10, "kind": "branch", "zip_code": "1000", "country": "X"}, {"record_id": 11, "kind": "branch", "zip_code": "1000", "country": "Y"},
                {"record_id": 12, "kind": "branch", "zip_code": "2000", "country": "Y"}, {"record_id": 13, "kind": "branch", "zip_code": None, "country": "Y"},
                {"record_id": 20, "kind": "employee", "branch_id": 10, "employee": person}, {"record_id": 21, "kind": "employee", "branch_id": 11, "employee": person | {"job_title": "Teller"}},
                {"record_id": 22, "kind": "employee", "branch_id": 12, "employee": person | {"salary": None}}]
    tables = {
        "bank_register": register,
        "bank_customers": [{"customer_cpr": "C1", "branch_id": 10, "employee_id": 20}, {"customer_cpr": "C2", "branch_id": 11, "employee_id": 99}],
        "account_types": [{"account_type_id": "T"}], "currency_rates": [{"currency": "DKK"}],
        "bank_accounts": [{"account_id": "A1", "customer_cpr": "C1", "currency": "DKK"}, {"account_id": "A1", "customer_cpr": "C1", "currency": "DKK"},
                          {"account_id": "A2", "customer_cpr": "C1"}, {"account_id": "A2", "customer_cpr": "C2"}, {"account_id": "A3", "currency": "ZZZ"}],
        "cards": [{"card_number": 1, "expiration_date": dt.date(2025, 1, 1), "account_id": "A2"}, {"card_number": 2, "expiration_date": dt.date(2025, 1, 1), "account_id": "A1"}] * 2,
        "loans": [{"loan_id": 7, "customer_cpr": "C1", "payments": [pay, pay, pay | {"account_id": "A2"}, pay | {"account_id": None}]}],
        "bank_transfers": [{"transaction_id": "X", "account_from": "A1", "account_to": "A2"}],
    }
    return {name: frame(spark, name, rows) for name, rows in tables.items()}


def listed(frame):
    return {(r.table_name, r.row_key, r.reason, r.removed, r.records) for r in frame.collect()}


def test_loading_removes_conflicts_and_dangling_references(bank):
    assert listed(bank_state.changes(bank_state.load_bank(bank))) == {
        ("bank_register", "12", "zip_code", True, 1), ("bank_register", "22", "branch_id", False, 1), ("bank_customers", "C2", "employee_id", False, 1),
        ("bank_accounts", "A2", "duplicate", True, 2), ("bank_accounts", "A3", "currency", False, 1), ("cards", "1|2025-01-01", "account_id", False, 1),
        ("loan_payments", "7|A2|2022-01-01 00:00:00.000000", "account_id", True, 1), ("bank_transfers", "X", "account_to", False, 1)}


def test_a_deleted_city_takes_its_branch_and_empties_the_references_to_it(bank):
    found = listed(bank_state.changes(bank_state.delete_rows(bank, {"city": F.col("country") == "X"})))
    assert found == {("bank_register", "1", "deleted", True, 1), ("bank_register", "10", "zip_code", True, 1), ("bank_register", "20", "branch_id", False, 1),
                     ("bank_customers", "C1", "branch_id", False, 1)}


def test_loading_the_loaded_bank_changes_nothing(spark, odd, tmp_path):
    raw = jobs._bank(spark, odd)
    bank_state.load_job(raw, str(tmp_path / "bank"), str(tmp_path / "removed"))
    assert listed(jobs.bank_load(spark, odd)) and not listed(jobs.bank_load(spark, str(tmp_path / "bank")))
    assert spark.read.parquet(str(tmp_path / "removed" / "bank_accounts")).count() > 0


def test_chains_of_deletes_reach_the_last_table(spark):
    tables = {"c": spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id long, b long"), "b": spark.createDataFrame([(10, 100), (20, 200)], "id long, a long"),
              "a": spark.createDataFrame([(100, "gone"), (200, None)], "id long, removed_for string")}
    links = [Reference("c", ("b",), "b", ("id",), cascade=True), Reference("b", ("a",), "a", ("id",), cascade=True)]
    assert {(r.id, r.removed_for) for r in settle(tables, links)["c"].collect()} == {(1, "b"), (2, None), (3, None)}


def test_staff_and_card_deletes(spark, bank, odd):
    kept = {r.record_id: r.salary for r in cards.staff_changes(bank["bank_register"], "%STUDENT assistant%", as_of=dt.date(2023, 1, 1)).collect()}
    # The assistant on 180 is raised to 216 first and stays; the teller on 180 goes, the unpaid one stays.
    assert kept == {20: Decimal("216.00"), 22: None}
    catalog = jobs.card_catalog(spark, odd)
    left = catalog.filter(~F.coalesce((F.col("brand") == "Nordkort") & (F.col("category") == "Credit"), F.lit(False))).count()
    assert jobs.delete_cards_by_type(spark, odd).count() == left < catalog.count()


def test_rows_that_break_the_schema_go_to_quarantine(spark, odd, tmp_path):
    t = jobs._bank(spark, odd)
    bank_state.schema_check_job(t["cards"], t["loans"], t["bank_customers"], str(tmp_path / "clean"), str(tmp_path / "bad"))
    clean, bad = (spark.read.parquet(str(tmp_path / n / "cards")) for n in ("clean", "bad"))
    assert clean.count() + bad.count() == t["cards"].count() and bad.count() > 0
    assert clean.groupBy("card_number", "expiration_date").count().filter("count > 1").isEmpty()
