"""Banking reports, changes and rules against their SQL statements, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kestrel import jobs
from kestrel.plans import banking
from kestrel.plans import banking_sql as S
from kestrel.sources.tables import SCHEMAS

from compare import assert_same, duck

SQL_CASES = {
    "transfers_by_account_type": S.TRANSFERS_BY_ACCOUNT_TYPE_SQL,
    "overdrawn_accounts": S.OVERDRAWN_ACCOUNTS_SQL,
    "transactions_per_customer": S.TRANSACTIONS_PER_CUSTOMER_SQL,
    "convert_currency": S.CONVERT_CURRENCY_SQL,
    "customer_standing": S.CUSTOMER_STANDING_SQL,
    "account_integrity": S.ACCOUNT_INTEGRITY_SQL,
    "orphan_references": S.ORPHAN_REFERENCES_SQL,
    "commission_update": S.COMMISSION_UPDATE_SQL,
    "credit_limit_update": S.CREDIT_LIMIT_UPDATE_SQL,
    "purge_transfers": S.PURGE_TRANSFERS_SQL,
    "delete_set_null": S.DELETE_SET_NULL_SQL,
    "accrue_interest": S.ACCRUE_INTEREST_SQL,
    "guarded_balance_update": S.GUARDED_BALANCE_UPDATE_SQL,
    "account_statements": S.ACCOUNT_STATEMENTS_SQL,
    "insert_accounts": S.INSERT_ACCOUNTS_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), root, SQL_CASES[name])


def test_counterparty_estimate_within_bound(spark, odd):
    got = {r.account_from: r for r in jobs.counterparties_approx(spark, odd).collect()}
    exact = duck(odd, S.COUNTERPARTIES_EXACT)
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        g = got[rec.account_from]
        assert g.transfers == rec.transfers
        bound = 1 if rec.counterparties < 20 else 0.05 * rec.counterparties
        assert abs(g.counterparties - rec.counterparties) <= bound


def test_open_accounts_unique_and_reproducible(spark, odd):
    first = jobs.open_accounts(spark, odd)
    rows = first.collect()
    assert rows == jobs.open_accounts(spark, odd).collect() or sorted(rows) == sorted(jobs.open_accounts(spark, odd).collect())
    existing = {r.account_id for r in spark.read.parquet(f"{odd}/bank_accounts.parquet").select("account_id").collect()}
    ids = [r.account_id for r in rows]
    assert len(ids) == len(set(ids)) and not (set(ids) & existing)
    assert all(len(i) == 8 for i in ids)
    cards = banking.new_cards(first).collect()
    assert len(cards) == len(rows) and all(c.expiration_date == dt.date(2026, 1, 1) for c in cards)


def test_account_ids_go_on_after_the_last_number(spark):
    account = lambda i, currency, customer: (i, "a", currency, Decimal("0.00"), dt.date(2020, 1, 1), "111", customer)
    for last, expected in (("99999998", ["99999999", "A0000000"]), ("99999999", ["A0000000", "A0000001"]), ("A000000Z", ["A0000010", "A0000011"])):
        rows = [account("99999998", "DKK", "0"), account(last, "EUR", "1"), account("00000007", "EUR", "2")]
        accounts = spark.createDataFrame(rows, SCHEMAS["bank_accounts"])
        assert sorted(r.account_id for r in banking.open_accounts(accounts).collect()) == expected


def test_hand_built_changes(spark):
    types = spark.createDataFrame(
        [("111", "Basic", Decimal("5000.00"), Decimal("0.00500")),
         ("121", "Black", None, Decimal("0.01000"))], SCHEMAS["account_types"])
    accounts = spark.createDataFrame(
        [("00000001", "a", "DKK", Decimal("-4975.12"), dt.date(2020, 1, 1), "111", "1"),
         ("00000002", "b", "USD", Decimal("1000.00"), dt.date(2020, 1, 1), "121", "2"),
         ("00000003", "c", "DKK", None, dt.date(2020, 1, 1), "111", "3"),
         ("00000004", "d", "DKK", Decimal("10.00"), dt.date(2020, 1, 1), None, "3")],
        SCHEMAS["bank_accounts"])
    out = {r.account_id: r for r in banking.accrue_interest(accounts, types).collect()}
    # -4975.12 * 1.005 = -4999.9956, rounded to -5000.00: exactly at the limit, which passes
    assert out["00000001"].new_standing == Decimal("-5000.00") and out["00000001"].accepted
    assert out["00000003"].new_standing is None and out["00000003"].accepted
    assert out["00000004"].new_standing == Decimal("10.00")
    rates = spark.createDataFrame([("USD", Decimal("2.500"), Decimal("6.69000000"))], SCHEMAS["currency_rates"])
    conv = {r.account_id: r.dkk for r in banking.convert_currency(accounts, rates).collect()}
    assert conv["00000002"] == Decimal("6690.00") and conv["00000001"] is None
    upd = {r.currency: r for r in banking.commission_update(
        spark.createDataFrame([("A", Decimal("2.000"), Decimal("1")), ("B", Decimal("1.500"), Decimal("1")),
                               ("C", Decimal("3.000"), Decimal("1"))], SCHEMAS["currency_rates"])).collect()}
    assert upd["A"].new_commission == Decimal("2.050") and not upd["B"].changed and not upd["C"].changed


def test_guarded_update_equality_passes(spark):
    types = spark.createDataFrame([("111", "Basic", Decimal("5000.00"), Decimal("0"))], SCHEMAS["account_types"])
    changes = spark.createDataFrame(
        [("t1", "A", dt.datetime(2022, 12, 2), "111", Decimal("-5000.00")),
         ("t2", "A", dt.datetime(2022, 12, 3), "111", Decimal("-5000.01")),
         ("t3", "B", dt.datetime(2022, 12, 3), None, Decimal("-99999.00"))],
        "transaction_id string, account_id string, transaction_timestamp timestamp_ntz, "
        "account_type_id string, new_standing decimal(16,2)")
    out = {r.transaction_id: r for r in banking.guarded_balance_update(changes, types).collect()}
    assert out["t1"].accepted and out["t1"].final
    assert not out["t2"].accepted and not out["t2"].final
    assert out["t3"].accepted and out["t3"].final
    purge = banking.purge_transfers(spark.createDataFrame(
        [("x", "a", "b", dt.datetime(2022, 11, 30), None, None, None),
         ("y", "a", "b", dt.datetime(2022, 12, 5), None, Decimal("10.00"), None),
         ("z", "a", "b", dt.datetime(2022, 12, 5), None, Decimal("10.00"), Decimal("1.00"))],
        SCHEMAS["bank_transfers"]).withColumn("recorded_at", F.current_timestamp()))
    assert sorted(r.transaction_id for r in purge.collect()) == ["y"]


def test_counterparty_sketch_option_runs(spark, small):
    from kestrel.sources.tables import read_table
    out = banking.counterparties_approx(read_table(spark, small, "bank_transfers"), exact=False).collect()
    assert out and all(r.counterparties >= 1 for r in out)


def test_statements_work_back_from_the_balance(spark):
    def account(number, currency, standing):
        return (number, None, currency, standing and Decimal(standing), dt.date(2020, 1, 1), None, None)

    def transfer(number, sender, receiver, month, amount, rate="1.00"):
        return (number, sender, receiver, dt.datetime(2022, month, 3), dt.datetime(2022, month, 4), amount and Decimal(amount), rate and Decimal(rate))

    accounts = spark.createDataFrame([account("A", "DKK", "100.00"), account("A", "DKK", "100.00"), account("B", "EUR", "10.00"), account("C", "ZZZ", None),
                                      account("D", "DKK", "1.00"), account("D", "DKK", "2.00")], SCHEMAS["bank_accounts"])
    rows = [transfer("1", "A", "B", 1, "1.00", "0.20"),  # 0.20 / 8 = 0.025, rounded to 0.03
            transfer("2", "B", "A", 3, "5.00", "8.00"), transfer("3", "A", "A", 3, "7.00"), transfer("4", "A", "C", 3, "2.00"),
            transfer("5", None, "A", 3, "9.00", None), transfer("6", "D", "X", 3, "1.00")]
    transfers = spark.createDataFrame(rows + rows[:2], SCHEMAS["bank_transfers"])
    rates = spark.createDataFrame([("DKK", Decimal(1), Decimal(1)), ("EUR", Decimal(1), Decimal(8))], SCHEMAS["currency_rates"])
    found = {(r.account_id, r.month.month): tuple(None if v is None else float(v) for v in r[2:]) for r in banking.account_statements(accounts, transfers, rates).collect()}
    assert found == {("A", 1): (63.0, 0.0, 1.0, 62.0, 0), ("A", 3): (62.0, 47.0, 9.0, 100.0, 1), ("B", 1): (14.97, 0.03, 0.0, 15.0, 0),
                     ("B", 3): (15.0, 0.0, 5.0, 10.0, 0), ("C", 3): (None, 0.0, 0.0, None, 1)}
    assert [tuple(r) for r in banking.conflicting_accounts(accounts).collect()] == [("D", 2)]


def test_statements_sort_no_transfers_by_receiver(spark, small):
    plan = jobs.account_statements(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan and "REPARTITION_BY_NUM" in plan


def test_statements_shuffle_months_once(spark, small):
    plan = jobs.account_statements(spark, small)._jdf.queryExecution().executedPlan().toString()
    above_union = plan[:plan.index("Union")]
    assert above_union.count("Exchange hashpartitioning") == 1 and "REPARTITION_BY_NUM" in above_union
