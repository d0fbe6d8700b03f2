"""Banking reports, bulk changes and integrity rules over account and transfer tables.

Changes never update in place: each returns the new version of a table (and
rejected rows where a rule applies); the ``*_job`` functions write those to a
new location, so a path being read is never overwritten.

Scale notes. ``account_types`` and ``currency_rates`` are fixed reference
tables of a handful of rows; they are broadcast explicitly. Accounts and
transfers grow; transfers are the largest table and one settlement account
sends about a tenth of them, so transfers are aggregated per sender *before*
any join on the sender (partial aggregation absorbs the hot key), and
joins that must carry single transfers rely on adaptive skew-join splitting.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.files import write_table


def _money(x: Column, scale: int = 2, precision: int = 15) -> Column:
    """Round half away from zero to ``scale`` decimals and store as decimal(precision, scale)."""
    return F.round(x, scale).cast(f"decimal({precision},{scale})")


def unique_transfers(transfers: DataFrame) -> DataFrame:
    """One row per transaction_id (rows sharing an id are exact copies)."""
    return transfers.dropDuplicates(["transaction_id"])


# --------------------------------------------------------------------------- reports

def transfers_by_account_type(types: DataFrame, accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Total transferred DKK (stored rate) per sender account type, largest first."""
    per_sender = (unique_transfers(transfers).filter(F.col("account_from").isNotNull())
                  .groupBy("account_from")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount") * F.col("exchange_rate")).alias("dkk")))
    sender_types = (accounts.filter(F.col("account_type_id").isNotNull())
                    .join(F.broadcast(types.select("account_type_id", "account_type_name")), "account_type_id")
                    .select(F.col("account_id").alias("account_from"), "account_type_name").distinct())
    return (per_sender.join(sender_types, "account_from")
            .groupBy("account_type_name")
            .agg(F.sum("n").cast("long").alias("transfers"), F.sum("dkk").cast("decimal(38,4)").alias("amount_dkk"))
            .orderBy(F.col("amount_dkk").desc_nulls_last()))


def overdrawn_accounts(accounts: DataFrame, types: DataFrame) -> DataFrame:
    """Account rows with a negative balance and their type's credit limit, most negative first."""
    return (accounts.filter(F.col("standing") < 0)
            .join(F.broadcast(types.select("account_type_id", "credit_limit")), "account_type_id", "left")
            .select("account_id", "standing", "currency", "customer_cpr", "credit_limit")
            .orderBy("standing"))


def transactions_per_customer(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Outgoing transfers per customer over all their accounts, smallest sender and amount."""
    per_sender = (unique_transfers(transfers).filter(F.col("account_from").isNotNull())
                  .groupBy("account_from")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("amount").alias("min_amount")))
    owners = (accounts.filter(F.col("customer_cpr").isNotNull())
              .select("customer_cpr", F.col("account_id").alias("account_from")).distinct())
    return (per_sender.join(owners, "account_from")
            .groupBy("customer_cpr")
            .agg(F.sum("n").cast("long").alias("transfers"), F.min("account_from").alias("first_account"),
                 F.min("min_amount").alias("smallest_amount"))
            .orderBy(F.col("smallest_amount").asc_nulls_last()))


def convert_currency(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Each account balance in DKK at its currency's rate, rounded per account (commission unused)."""
    return (accounts.join(F.broadcast(rates.select("currency", "rate")), "currency", "left")
            .select("account_id", "currency", "standing",
                    _money(F.col("standing") * F.col("rate")).alias("dkk")))


def customer_standing(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Total DKK balance per customer; each account is rounded before summing."""
    conv = (accounts.filter(F.col("customer_cpr").isNotNull())
            .join(F.broadcast(rates.select("currency", "rate")), "currency", "left")
            .select("customer_cpr", _money(F.col("standing") * F.col("rate")).alias("dkk")))
    return conv.groupBy("customer_cpr").agg(F.count(F.lit(1)).alias("accounts"),
                                            F.sum("dkk").cast("decimal(38,2)").alias("total_dkk"))


def counterparties_approx(transfers: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per sender: exact transfer count and the number of distinct receivers.

    By default the receiver count is exact, in two aggregates: distinct
    (sender, receiver) pairs are shuffled on both keys, which spreads a hot
    sender over many tasks, then pairs are counted per sender with partial
    aggregation. ``exact=False`` uses a mergeable HyperLogLog++ sketch
    (relative error ``rsd``) instead; at small counts its error can exceed one.
    """
    tx = unique_transfers(transfers).filter(F.col("account_from").isNotNull())
    if not exact:
        return (tx.groupBy("account_from")
                .agg(F.count(F.lit(1)).cast("long").alias("transfers"),
                     F.approx_count_distinct("account_to", rsd).cast("long").alias("counterparties")))
    pairs = tx.groupBy("account_from", "account_to").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("account_from")
            .agg(F.sum("_n").cast("long").alias("transfers"),
                 F.count("account_to").cast("long").alias("counterparties")))


# --------------------------------------------------------------------------- statements

def conflicting_accounts(accounts: DataFrame) -> DataFrame:
    """Account ids that still have several rows once exact repeats are removed, with the number of those rows."""
    rows = accounts.distinct().groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
    return rows.filter(F.col("rows") > 1)


def account_statements(accounts: DataFrame, transfers: DataFrame, rates: DataFrame) -> DataFrame:
    """Opening balance, money received and sent, and closing balance of every account and month with a transfer.

    ``standing`` is the balance after all transfers, so each month is worked back
    from it. The receiver gets the amount at the stored rate over the rate of its
    own currency, rounded per transfer. A side without a value (a null, an
    unknown currency, a rate of 0) adds nothing and counts in ``unvalued``.
    Accounts with conflicting rows are left out (:func:`conflicting_accounts`).

    Sent money is summed per account and month before it meets the accounts, which
    absorbs hot senders. Transfers stream past a hash table of each task's accounts, so
    hot receivers need no memory. The window runs over the months of one account.
    """
    # A fixed number of tasks: joined by size, each would hold the months of very many accounts at once.
    # Twice as many as usual, as each sums, joins and sorts the months of its accounts.
    tasks = 2 * int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = (accounts.distinct().repartition(tasks, "account_id").groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("_rows"), F.first("currency").alias("currency"), F.first("standing").alias("standing"))
             .filter(F.col("_rows") == 1).drop("_rows").hint("shuffle_hash"))
    moved = unique_transfers(transfers.withColumn("month", F.trunc(F.to_date("transaction_timestamp"), "month")))
    # The quotient keeps 13 decimals, so halves are told apart exactly for rates below 200 DKK.
    dkk_rate = F.broadcast(rates.select("currency", F.nullif("rate", F.lit(0)).alias("rate")))
    received = (moved.select(F.col("account_to").alias("account_id"), "month", (F.col("amount") * F.col("exchange_rate")).alias("dkk"))
                .repartition(tasks, "account_id")
                .join(known.select("account_id", "currency").hint("shuffle_hash"), "account_id").join(dkk_rate, "currency", "left")
                .select("account_id", "month", _money(F.col("dkk") / F.col("rate"), precision=38).alias("value")))
    sent = moved.select(F.col("account_from").alias("account_id"), "month", F.col("amount").alias("value"))

    def monthly(side: DataFrame, name: str) -> DataFrame:
        total = F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)")
        other = "sent" if name == "received" else "received"
        return (side.groupBy("account_id", "month").agg(total.alias(name), F.count_if(F.col("value").isNull()).alias("unvalued"))
                .withColumn(other, F.lit(0).cast("decimal(38,2)")))

    # Dealt out by account once, the months need no other shuffle for their sums, the join and the window.
    months = (monthly(received, "received").unionByName(monthly(sent, "sent")).repartition(tasks, "account_id").groupBy("account_id", "month")
              .agg(*[F.sum(c).alias(c) for c in ("received", "sent", "unvalued")]).join(known, "account_id"))
    later = Window.partitionBy("account_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("received") - F.col("sent")
    closing = F.col("standing") - F.coalesce(F.sum(net).over(later), F.lit(0))
    return (months.withColumn("closing", closing)
            .select("account_id", "month", (F.col("closing") - net).cast("decimal(38,2)").alias("opening"),
                    *[F.col(c).cast("decimal(38,2)").alias(c) for c in ("received", "sent", "closing")], F.col("unvalued").cast("long")))


def account_statements_job(accounts: DataFrame, transfers: DataFrame, rates: DataFrame, statements_path: str, left_out_path: str) -> None:
    """Write the monthly statements, and the accounts left out for conflicting rows."""
    write_table(account_statements(accounts, transfers, rates), statements_path)
    write_table(conflicting_accounts(accounts), left_out_path)


# --------------------------------------------------------------------------- integrity

ACCOUNT_LENGTH_RULES = [("id_length", "account_id", 8), ("name_length", "account_name", 24),
                        ("cpr_length", "customer_cpr", 10)]


def account_integrity(accounts: DataFrame) -> DataFrame:
    """Every (row, broken rule): duplicate ids and over-long id, name or customer number."""
    dup_ids = (accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1).select("account_id", F.lit(True).alias("_dup")))
    flagged = accounts.join(dup_ids, "account_id", "left")
    checks = [F.when(F.col("_dup"), F.struct(F.lit("duplicate_id").alias("rule"), F.col("account_id").alias("value")))]
    for rule, col, limit in ACCOUNT_LENGTH_RULES:
        checks.append(F.when(F.length(col) > limit, F.struct(F.lit(rule).alias("rule"), F.col(col).alias("value"))))
    return (flagged.select("account_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
            .select("account_id", "v.rule", "v.value"))


def account_integrity_job(accounts: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write rows breaking a rule to a quarantine table (with their rules) and the rest as the clean table."""
    violations = account_integrity(accounts)
    bad = violations.groupBy("account_id").agg(F.collect_set("rule").alias("rules"))
    write_table(accounts.join(bad, "account_id", "inner"), quarantine_path)
    write_table(accounts.join(bad, "account_id", "left_anti"), clean_path)


ORPHAN_EDGES = [
    ("bank_transfers", "account_from", "bank_accounts", "account_id"),
    ("bank_transfers", "account_to", "bank_accounts", "account_id"),
    ("bank_accounts", "currency", "currency_rates", "currency"),
    ("bank_accounts", "account_type_id", "account_types", "account_type_id"),
]


def orphan_references(frames: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values with no parent row, per edge; null references pass.

    Child values are counted first (partial aggregation), so the anti join
    sees one row per distinct value, not one per transfer.
    """
    parts = []
    for child, ccol, parent, pcol in ORPHAN_EDGES:
        counts = (frames[child].filter(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
        parents = frames[parent].select(F.col(pcol).alias("value")).distinct()
        parts.append(counts.join(parents, "value", "left_anti")
                     .select(F.lit(f"{child}.{ccol}").alias("child"), "value", F.col("rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- bulk changes

def commission_update(rates: DataFrame, factor: str = "1.025", low: str = "1.5", high: str = "3") -> DataFrame:
    """Raise commissions strictly between ``low`` and ``high`` by ``factor`` (3 decimals, half away from zero)."""
    c = F.col("commission")
    hit = (c > F.lit(Decimal(low))) & (c < F.lit(Decimal(high)))
    new = F.when(hit, _money(c * F.lit(Decimal(factor)), 3, 6)).otherwise(c)
    return rates.select("currency", "commission", new.alias("new_commission"), F.coalesce(hit, F.lit(False)).alias("changed"))


def credit_limit_update(types: DataFrame, type_name: str = "Premier", new_limit: str = "6300.00") -> DataFrame:
    """Set the credit limit of the account type with this exact name."""
    lim = F.when(F.col("account_type_name") == type_name, F.lit(Decimal(new_limit)).cast("decimal(15,2)")) \
        .otherwise(F.col("credit_limit"))
    return types.select("account_type_id", "account_type_name", lim.alias("credit_limit"), "interest")


def purge_transfers(transfers: DataFrame, as_of: dt.datetime = dt.datetime(2023, 1, 1),
                    min_dkk: str = "1000") -> DataFrame:
    """Transfers that survive deleting those under ``min_dkk`` DKK or dated over a month before ``as_of``.

    A condition that is null because of null values does not delete.
    """
    cutoff = F.add_months(F.lit(as_of.date()), -1)
    small = (F.col("amount") * F.col("exchange_rate")) < F.lit(Decimal(min_dkk))
    old = F.to_date(F.col("transaction_timestamp")) < cutoff
    return transfers.filter(~F.coalesce(small | old, F.lit(False)))


def delete_set_null(accounts: DataFrame, deleted_types: list[str] = ("0161",)) -> DataFrame:
    """Null the type reference of accounts whose type is deleted; rows and other values unchanged."""
    ids = list(deleted_types)
    ref = F.when(F.col("account_type_id").isin(ids), F.lit(None).cast("string")).otherwise(F.col("account_type_id"))
    return accounts.withColumn("account_type_id", ref)


def delete_types_job(accounts: DataFrame, types: DataFrame, deleted_types: list[str],
                     types_path: str, accounts_path: str) -> None:
    """Write account types without the deleted ones and accounts with references nulled."""
    write_table(types.filter(~F.col("account_type_id").isin(list(deleted_types))), types_path)
    write_table(delete_set_null(accounts, deleted_types), accounts_path)


def accrue_interest(accounts: DataFrame, types: DataFrame) -> DataFrame:
    """One year of interest on every balance, debts included, checked against the credit limit."""
    j = accounts.join(F.broadcast(types.select("account_type_id", "credit_limit", "interest")), "account_type_id", "left")
    grown = _money(F.col("standing") * (F.lit(1) + F.col("interest")))
    new = F.when(F.col("standing").isNotNull() & F.col("interest").isNotNull(), grown).otherwise(F.col("standing"))
    rejected = F.coalesce(F.col("new_standing") < -F.col("credit_limit"), F.lit(False))
    return (j.withColumn("new_standing", new)
            .select("account_id", "standing", "new_standing", (~rejected).alias("accepted")))


def balance_changes(transfers: DataFrame, accounts: DataFrame,
                    since: dt.datetime = dt.datetime(2022, 12, 1)) -> DataFrame:
    """Changes derived from transfers: the sender's stored balance minus the amount."""
    single = (accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.first("standing").alias("standing"),
                                                 F.first("account_type_id").alias("account_type_id"))
              .filter(F.col("_n") == 1).drop("_n"))
    tx = (unique_transfers(transfers)
          .filter((F.col("transaction_timestamp") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")) & F.col("amount").isNotNull()))
    return (tx.join(single, tx["account_from"] == single["account_id"])
            .select("transaction_id", "account_id", "transaction_timestamp", "account_type_id",
                    (F.col("standing") - F.col("amount")).alias("new_standing")))


def guarded_balance_update(changes: DataFrame, types: DataFrame) -> DataFrame:
    """Accept a new balance unless it is below minus the type's credit limit; latest accepted wins.

    The latest accepted change per account is found with an aggregate keyed by
    account and joined back on the transaction id, so an account with very
    many changes is never one window partition.
    """
    j = changes.join(F.broadcast(types.select("account_type_id", "credit_limit")), "account_type_id", "left")
    accepted = ~F.coalesce(F.col("new_standing") < -F.col("credit_limit"), F.lit(False))
    j = j.withColumn("accepted", accepted)
    latest = (j.filter("accepted").groupBy("account_id")
              .agg(F.max(F.struct("transaction_timestamp", "transaction_id")).alias("_m"))
              .select(F.col("_m.transaction_id").alias("transaction_id"), F.lit(True).alias("final")))
    return (j.join(latest, "transaction_id", "left")
            .select("transaction_id", "account_id", F.col("new_standing").cast("decimal(16,2)"), "credit_limit",
                    "accepted", F.coalesce(F.col("final"), F.lit(False)).alias("final")))


def guarded_balance_job(accounts: DataFrame, transfers: DataFrame, types: DataFrame,
                        accounts_path: str, rejected_path: str) -> None:
    """Write accounts with each final accepted balance applied, and the rejected changes."""
    result = guarded_balance_update(balance_changes(transfers, accounts), types)
    finals = result.filter("final").select("account_id", F.col("new_standing").alias("_new"))
    updated = (accounts.join(finals, "account_id", "left")
               .withColumn("standing", F.coalesce(F.col("_new").cast("decimal(15,2)"), F.col("standing")))
               .drop("_new"))
    write_table(updated, accounts_path)
    write_table(result.filter(~F.col("accepted")), rejected_path)


def insert_accounts(base: DataFrame, batch: DataFrame, types: DataFrame, rates: DataFrame,
                    name_limit: int = 24) -> DataFrame:
    """Check a batch of new accounts against key, reference and length rules.

    Reasons in order: ``duplicate_key`` (null id, an id already present, or an
    id repeated inside the batch: every copy), ``unknown_type``,
    ``unknown_currency``, ``too_long``.
    """
    batch_counts = batch.groupBy("account_id").agg(F.count(F.lit(1)).alias("_bn"))
    base_ids = base.select("account_id").distinct().withColumn("_in_base", F.lit(True))
    type_ids = types.select("account_type_id", F.lit(True).alias("_type_ok"))
    currencies = rates.select("currency", F.lit(True).alias("_cur_ok"))
    j = (batch.join(batch_counts, "account_id", "left").join(base_ids, "account_id", "left")
         .join(F.broadcast(type_ids), "account_type_id", "left")
         .join(F.broadcast(currencies), "currency", "left"))
    reason = (F.when(F.col("account_id").isNull() | F.col("_in_base").isNotNull() | (F.col("_bn") > 1),
                     F.lit("duplicate_key"))
              .when(F.col("account_type_id").isNotNull() & F.col("_type_ok").isNull(), F.lit("unknown_type"))
              .when(F.col("currency").isNotNull() & F.col("_cur_ok").isNull(), F.lit("unknown_currency"))
              .when(F.length("account_name") > name_limit, F.lit("too_long")))
    return j.select(*batch.columns, reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def split_batch(accounts: DataFrame, cutoff: dt.date = dt.date(2022, 1, 1)) -> tuple[DataFrame, DataFrame]:
    """Base accounts opened before ``cutoff`` and the batch opened from it on."""
    return accounts.filter(F.col("open_date") < cutoff), accounts.filter(F.col("open_date") >= cutoff)


def insert_accounts_job(base: DataFrame, batch: DataFrame, types: DataFrame, rates: DataFrame,
                        accounts_path: str, rejected_path: str) -> None:
    checked = insert_accounts(base, batch, types, rates)
    write_table(base.unionByName(checked.filter("accepted").select(*base.columns)), accounts_path)
    write_table(checked.filter(~F.col("accepted")), rejected_path)


def open_accounts(accounts: DataFrame, as_of: dt.date = dt.date(2023, 1, 1),
                  account_type: str = "111", name: str = "New basic account") -> DataFrame:
    """A new DKK account for every customer without one.

    New ids continue the bank's id sequence after the largest existing one,
    numbered by customer number, so they are unique among old and new ids and
    the same on every rerun over the same table. After 99999999 the sequence goes
    on with A0000000 in base 36; past ZZZZZZZZ the job fails. Numbering uses
    exact distributed positions (no single-partition window).
    """
    from kestrel.operators.series import series_positions

    has_dkk = accounts.filter(F.col("currency") == "DKK").select("customer_cpr").distinct()
    requests = (accounts.filter(F.col("customer_cpr").isNotNull()).select("customer_cpr").distinct()
                .join(has_dkk, "customer_cpr", "left_anti"))
    digits, letters = 10 ** 8, 10 * 36 ** 7  # where the ids with letters start: in the sequence, and in base 36
    top = accounts.agg(F.coalesce(F.max(
        F.when(F.col("account_id").rlike("^[0-9]{8}$"), F.col("account_id").try_cast("long"))
        .when(F.col("account_id").rlike("^[A-Z][0-9A-Z]{7}$"), F.conv("account_id", 36, 10).try_cast("long") - letters + digits)), F.lit(0)).alias("_top"))
    number = F.col("_top") + F.col("_pos") + 1
    new_id = (F.when(number < digits, F.lpad(number.cast("string"), 8, "0"))
              .when(number - digits + letters < 36 ** 8, F.conv((number - digits + letters).cast("string"), 10, 36))
              .otherwise(F.raise_error(F.lit("no account ids are left"))))
    numbered = series_positions(requests.withColumn("_all", F.lit(0)), ["_all"], "customer_cpr",
                                block=F.substring("customer_cpr", 1, 5), position="_pos")
    return (numbered.crossJoin(F.broadcast(top))
            .select(new_id.alias("account_id"),
                    "customer_cpr", F.lit(name).alias("account_name"), F.lit("DKK").alias("currency"),
                    F.lit(Decimal("0.00")).cast("decimal(15,2)").alias("standing"),
                    F.lit(as_of).alias("open_date"), F.lit(account_type).alias("account_type_id")))


def new_cards(new_accounts: DataFrame, as_of: dt.date = dt.date(2023, 1, 1), card_type: str = "1") -> DataFrame:
    """One card per new account, expiring three years after ``as_of``.

    Card numbers are placeholders keyed on the account id (hex of its md5),
    so reruns agree; they are not real card numbers.
    """
    return new_accounts.select(
        F.upper(F.substring(F.md5(F.concat(F.lit("card:"), F.col("account_id"))), 1, 16)).alias("card_number"),
        F.add_months(F.lit(as_of), 36).alias("expiration_date"),
        F.lit(card_type).alias("card_type_id"), "account_id")


def open_accounts_job(accounts: DataFrame, accounts_path: str, cards_path: str,
                      as_of: dt.date = dt.date(2023, 1, 1)) -> None:
    new = open_accounts(accounts, as_of)
    write_table(accounts.unionByName(new), accounts_path)
    write_table(new_cards(new, as_of), cards_path)


# --------------------------------------------------------------------------- writers of new table versions

def commission_update_job(rates: DataFrame, out_path: str) -> None:
    """Write the rate table with updated commissions as a new version at ``out_path``."""
    upd = commission_update(rates)
    write_table(rates.join(upd.select("currency", "new_commission"), "currency", "left")
                .withColumn("commission", F.coalesce("new_commission", "commission")).drop("new_commission"), out_path)


def purge_transfers_job(transfers: DataFrame, out_path: str, as_of: dt.datetime = dt.datetime(2023, 1, 1)) -> None:
    """Write the surviving transfers as a new table version."""
    write_table(purge_transfers(transfers, as_of), out_path)


def accrue_interest_job(accounts: DataFrame, types: DataFrame, out_path: str) -> None:
    """Write the account table with each accepted yearly balance applied, as a new version.

    Accounts are matched to their result row by position in one pass (the
    result keeps every input row and column order), so repeated ids stay apart.
    """
    j = accounts.join(F.broadcast(types.select("account_type_id", "credit_limit", "interest")), "account_type_id", "left")
    grown = _money(F.col("standing") * (F.lit(1) + F.col("interest")))
    new = F.when(F.col("standing").isNotNull() & F.col("interest").isNotNull(), grown).otherwise(F.col("standing"))
    ok = ~F.coalesce(new < -F.col("credit_limit"), F.lit(False))
    write_table(j.withColumn("standing", F.when(ok, new).otherwise(F.col("standing"))).select(*accounts.columns), out_path)
