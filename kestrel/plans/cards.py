"""Reports and changes over cards, loans, customers and the bank's register.

The register holds cities, branches, employees, card brands, card categories and
card types in one table, told apart by ``kind``. Register tables can grow, so no
join here forces a broadcast.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def records(register: DataFrame, kind: str) -> DataFrame:
    """The register's records of one kind."""
    return register.filter(F.col("kind") == kind)


def account_owners(accounts: DataFrame) -> DataFrame:
    """One customer per account id: the smallest number, where rows of one id disagree."""
    return accounts.groupBy("account_id").agg(F.min("customer_cpr").alias("customer_cpr"))


def loan_status(loans: DataFrame) -> DataFrame:
    """Per loan with at least one payment: total (initial amount), remaining and paid, largest first.

    Payments that a loan lists twice count once, and null amounts add nothing.
    """
    amounts = F.transform(F.array_distinct("payments"), lambda p: F.coalesce(p["amount"], F.lit(0)).cast("decimal(38,2)"))
    paid = F.aggregate(amounts, F.lit(0).cast("decimal(38,2)"), lambda a, b: (a + b).cast("decimal(38,2)"))
    return (loans.filter(F.size("payments") > 0)
            .select("loan_id", F.col("initial_amount").alias("total"), F.col("loan_amount").alias("remaining"), paid.alias("paid"))
            .orderBy(F.desc("total"), "loan_id"))


def high_limit_cards(cards: DataFrame, register: DataFrame, accounts: DataFrame, customers: DataFrame, limit: str = "50000") -> DataFrame:
    """Per account whose largest monthly card limit exceeds ``limit``: that card, the customer's adviser and the adviser's branch.

    Of cards with the same limit, the one with the highest number and date counts.
    """
    types = records(register, "card_type").select(F.col("record_id").alias("card_type_id"), F.col("limits.monthly_amount").alias("monthly_amount"))
    top = F.max(F.struct("monthly_amount", "card_number", "expiration_date")).alias("c")
    best = cards.join(types, "card_type_id").filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(top).filter(F.col("c.monthly_amount") > Decimal(limit))
    staff = records(register, "employee").select(F.col("record_id").alias("employee_id"), F.nullif(F.concat_ws(" ", "employee.first_name", "employee.last_name"), F.lit("")).alias("adviser"),
                                                 F.col("branch_id").alias("adviser_branch_id"))
    branches = records(register, "branch").select(F.col("record_id").alias("adviser_branch_id"), F.col("name").alias("adviser_branch"))
    return (best.join(account_owners(accounts), "account_id", "left").join(customers.select("customer_cpr", "employee_id"), "customer_cpr", "left")
            .join(staff, "employee_id", "left").join(branches, "adviser_branch_id", "left")
            .select("account_id", "c.card_number", "c.expiration_date", "c.monthly_amount", "customer_cpr", "employee_id", "adviser", "adviser_branch_id", "adviser_branch"))


def _named_types(register: DataFrame) -> DataFrame:
    """Card types with the names of their brand and category; unknown ones are null."""
    out = records(register, "card_type").select(F.col("record_id").alias("card_type_id"), "brand_id", "category_id")
    for part in ("brand", "category"):
        names = records(register, f"card_{part}").select(F.col("record_id").alias(f"{part}_id"), F.col("name").alias(part))
        out = out.join(names, f"{part}_id", "left")
    return out


def card_catalog(cards: DataFrame, register: DataFrame) -> DataFrame:
    """Every card row with its brand and category names, ordered by expiry date."""
    return (cards.join(_named_types(register), "card_type_id", "left")
            .select("card_number", "expiration_date", "account_id", "card_type_id", "brand", "category")
            .orderBy("expiration_date", "card_number", "account_id"))


def cards_per_customer(customers: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Number of cards over all of a customer's accounts; 0 for customers without cards. Exact repeats count once."""
    per_account = cards.distinct().groupBy("account_id").agg(F.count("*").alias("n"))
    owned = account_owners(accounts).join(per_account, "account_id").groupBy("customer_cpr").agg(F.sum("n").alias("cards"))
    return customers.select("customer_cpr").join(owned, "customer_cpr", "left").select("customer_cpr", F.coalesce("cards", F.lit(0)).alias("cards"))


def delete_cards_by_type(cards: DataFrame, register: DataFrame, brand: str, category: str) -> DataFrame:
    """The cards left after deleting those whose type has the given brand and category."""
    gone = _named_types(register).filter((F.col("brand") == brand) & (F.col("category") == category)).select("card_type_id")
    return cards.join(gone, "card_type_id", "left_anti").select(*cards.columns)


def staff_changes(register: DataFrame, title: str, as_of: dt.date, factor: str = "1.2", min_salary: str = "200", years: int = 10) -> DataFrame:
    """Raise salaries where the job title matches the pattern ``title`` in any case, then delete old low-paid staff.

    ``%`` stands for any text. Staff go if they are then paid under ``min_salary`` and were
    hired more than ``years`` years before ``as_of``. Null salaries and dates are no reason to go.
    """
    staff = records(register, "employee").select("record_id", "branch_id", "employee.*")
    paid = F.when(F.col("job_title").ilike(title), F.round(F.col("salary") * Decimal(factor), 2)).otherwise(F.col("salary"))
    leaves = (F.col("salary") < Decimal(min_salary)) & (F.col("employment_date") < F.add_months(F.lit(as_of), -12 * years))
    return staff.withColumn("salary", paid.cast("decimal(10,2)")).filter(~F.coalesce(leaves, F.lit(False)))


def customer_exposure(customers: DataFrame, accounts: DataFrame, loans: DataFrame, rates: DataFrame) -> DataFrame:
    """Balances, outstanding loans and net position of every customer in DKK.

    Every account and loan is converted and rounded before it is added up. Amounts in a
    null or unknown currency can't be converted; ``unconverted`` counts them.
    """
    known = rates.select("currency", "rate")  # a few currencies, so the planner may broadcast them

    def added(rows: DataFrame, amount: str, total: str) -> DataFrame:
        dkk = F.round(F.col(amount) * F.col("rate"), 2)
        return (rows.filter(F.col("customer_cpr").isNotNull()).join(known, "currency", "left").groupBy("customer_cpr")
                .agg(F.sum(dkk).alias(total), F.count_if(F.col(amount).isNotNull() & F.col("rate").isNull()).alias(f"{total}_open")))

    zero, money = F.lit(0), "decimal(38,2)"
    both = (customers.select("customer_cpr", "employee_id").join(added(accounts, "standing", "balance_dkk"), "customer_cpr", "left")
            .join(added(loans, "loan_amount", "loans_dkk"), "customer_cpr", "left"))
    balance, owed = (F.coalesce(c, zero).cast(money) for c in ("balance_dkk", "loans_dkk"))
    return both.select("customer_cpr", "employee_id", balance.alias("balance_dkk"), owed.alias("loans_dkk"), (balance - owed).cast(money).alias("net_dkk"),
                       (F.coalesce("balance_dkk_open", zero) + F.coalesce("loans_dkk_open", zero)).cast("long").alias("unconverted"))
