"""Streaming ingest: any batching and restarts give the batch answer."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq

from kestrel import jobs
from kestrel.plans import wind
from kestrel.sources.tables import Tables
from kestrel.streaming import ingest

from compare import assert_same


def _split_files(src: str, dest: str, parts: int, order: str | None = None) -> list[str]:
    table = pq.read_table(src)
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_power_ingest_any_batching_and_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="power-stream-")
    staging, source = os.path.join(work, "staging"), os.path.join(work, "source")
    os.makedirs(staging)
    os.makedirs(source)
    # reversed export order: later file rows arrive first
    files = _split_files(os.path.join(odd, "power_readings.parquet"), staging, 6, order=[("file_row", "descending")])
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "stream")
    for f in files[:3]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    ingest.start_power_ingest(spark, source, table, ckpt, max_files=1).awaitTermination()
    for f in files[3:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    ingest.start_power_ingest(spark, source, table, ckpt, max_files=2).awaitTermination()
    got = ingest.hourly_power_table(spark, table)
    want = wind.hourly_power(Tables(spark, odd).power_readings).drop("n_readings")
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.schema.simpleString() == want.schema.simpleString()
    # A made-up crash in the last batch: its old files are gone, the new ones and the commit were never written.
    last = max(os.listdir(os.path.join(ckpt, "commits")), key=lambda n: int(n) if n.isdigit() else -1)
    for path in glob.glob(os.path.join(table, f"batch_id={last}", "*.parquet")) + [os.path.join(ckpt, "commits", n) for n in (last, f".{last}.crc")]:
        os.remove(path)
    assert ingest.hourly_power_table(spark, table).count() < want.count()
    ingest.start_power_ingest(spark, source, table, ckpt, max_files=2).awaitTermination()
    assert sorted(ingest.hourly_power_table(spark, table).collect()) == sorted(want.collect())


def test_transfer_totals_any_batching_and_restart(spark, odd):
    work = tempfile.mkdtemp(prefix="transfer-stream-")
    staging, source = os.path.join(work, "staging"), os.path.join(work, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_files(os.path.join(odd, "bank_transfers.parquet"), staging, 5, order=[("recorded_at", "ascending")])
    deltas, ckpt = os.path.join(work, "deltas"), os.path.join(work, "stream")
    for f in files[:2]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    ingest.start_transfer_totals(spark, source, deltas, ckpt, max_files=1).awaitTermination()
    for f in files[2:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    ingest.start_transfer_totals(spark, source, deltas, ckpt, max_files=1).awaitTermination()
    sql = """
      WITH t AS (SELECT * FROM bank_transfers QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
      SELECT account_from, CAST(transaction_timestamp AS DATE) AS day, count(*) AS transfers,
             CAST(sum(amount * exchange_rate) AS DECIMAL(38,4)) AS amount_dkk
      FROM t WHERE account_from IS NOT NULL GROUP BY ALL"""
    assert_same(ingest.daily_transfer_totals(spark, deltas), odd, sql)


def test_registered_stream_jobs_read_whole_tables(spark, small):
    got = jobs.power_stream_ingest(spark, small)
    want = wind.hourly_power(Tables(spark, small).power_readings).drop("n_readings")
    assert sorted(got.collect()) == sorted(want.collect())
    assert jobs.transfer_stream_totals(spark, small).count() > 0


def _table_in_parts(source: str, name: str) -> str:
    """A root folder where the table is itself a folder of part files."""
    root = tempfile.mkdtemp(prefix="parts-")
    os.makedirs(os.path.join(root, f"{name}.parquet"))
    _split_files(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"), 3)
    return root


def test_power_ingest_reads_a_table_in_parts(spark, odd):
    got = ingest.power_stream_ingest(spark, _table_in_parts(odd, "power_readings"))
    want = wind.hourly_power(Tables(spark, odd).power_readings).drop("n_readings")
    assert sorted(got.collect()) == sorted(want.collect())


def test_transfer_totals_read_a_table_in_parts(spark, odd):
    got = ingest.transfer_stream_totals(spark, _table_in_parts(odd, "bank_transfers"))
    assert sorted(got.collect(), key=str) == sorted(ingest.transfer_stream_totals(spark, odd).collect(), key=str)
    assert got.count() > 0
