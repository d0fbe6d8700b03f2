"""Repeated keys, null keys, vectors of several lengths and extreme numbers, made up for the tests."""

from __future__ import annotations

import os
import re
import zlib

from pyspark.sql import functions as F

from kestrel.llm import ann, archives, samples


def arc(url, body):
    payload = f"HTTP/1.1 200 OK\r\n\r\n{body}".encode()
    return f"{url} 192.0.2.1 20240102030405 text/html {len(payload)}\n".encode() + payload + b"\n"


def test_records_under_one_key_are_all_kept(spark):
    rows = [(1, arc("http://a/", "same")), (1, arc("http://b/", "alone")), (1, arc("http://c/", "other") + arc("http://d/", "same")), (2, arc("http://e/", "same")), (2, arc("http://f/", "other"))]
    folder = archives.convert_archives(spark.createDataFrame(rows, "key long, arc binary"))
    found = {r.uri[7]: (r.record_type, r.refers_to, r.payload) for r in archives.read_archives(spark, folder).collect()}
    assert found == {"a": ("revisit", 2, None), "b": ("response", None, b"alone"), "c": ("revisit", 2, None), "d": ("revisit", 2, None),
                     "e": ("response", None, b"same"), "f": ("response", None, b"other")}


def test_revisits_name_the_record_they_repeat(spark):
    first, second = (next(archives.parse_arc(arc(f"http://{n}/", "x"))) for n in "ab")
    digest = archives.payload_digest(b"x")
    response = archives.warc_record(second, 2, {})
    revisit = archives.warc_record(first, 1, {digest: {"key": 2, "date": archives.warc_date(second.archive_date)}})
    assert re.search(rb"WARC-Record-ID: (\S+)", response)[1] == re.search(rb"WARC-Refers-To: (\S+)", revisit)[1]


def test_samples_stay_bounded_when_keys_are_null_or_rows_repeat(spark):
    rows = [(None, f"text {i}", "a") for i in range(5000)] + [(7, "again", "a")] * 5000 + [(8, "b", "b")]
    found = samples.labelled_sample(spark.createDataFrame(rows, "key long, text string, label string"), "label", "key", 50)
    assert 10 <= (found["label"] == "a").sum() <= 100 and (found["label"] == "b").sum() == 1


def test_every_length_is_searched_and_extreme_numbers_have_a_cosine(spark):
    rows = [(1, [1e200, 1e200]), (2, [1e-200, 0.0]), (3, [1.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 1.0, 0.0])]
    found = ann.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), k=1).collect()
    assert {r.query_id: (r.vec_id, round(r.score, 9)) for r in found} == {1: (3, 1.0), 2: (1, 0.707106781), 3: (1, 1.0), 4: (5, 0.707106781), 5: (4, 0.707106781)}


def test_packed_members_are_told_apart():
    """Members of every length around the piece size, an empty one, and plain bytes at the end."""
    def pack(part):
        packer = zlib.compressobj(4, zlib.DEFLATED, 31)
        return packer.compress(part) + packer.flush()

    parts = [b"x", b"", b"y" * 10**6] + [os.urandom(archives.PIECE_BYTES + n) for n in range(-60, 20)]
    assert list(archives.unpacked(b"".join(map(pack, parts)) + b"plain")) == [*parts, b"plain"]
    assert list(archives.unpacked(b"")) == []
