"""Biosignal jobs against their SQL statements, plus trimming and alignment on built recordings."""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel import jobs
from kestrel.plans import biosignals
from kestrel.plans import biosignals_sql as S
from kestrel.sources.tables import SCHEMAS

from compare import assert_same

SQL_CASES = {n[:-4].lower(): getattr(S, n) for n in dir(S) if n.endswith("_SQL")}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), root, SQL_CASES[name])


def _recording(path, n, start=0):
    t0 = dt.datetime(2022, 3, 1, 10, 0)
    return [(path, i, float(i % 7), t0 + dt.timedelta(seconds=i)) for i in range(start, start + n)]


def test_trim_and_align_full_length(spark):
    base = "/lake/raw/biosignal/{s}/{p}/round_1/phase3/HR.csv"
    rows = (_recording(base.format(s="cohort_a", p="ID_1"), 289)
            + _recording(base.format(s="cohort_a", p="ID_10"), 290)
            + _recording(base.format(s="cohort_b", p="ID_1"), 310))
    rows += rows[:5]  # exact repeats count once
    samples = spark.createDataFrame(rows, SCHEMAS["sensor_samples"])
    trimmed = biosignals.trim_recordings(samples)
    counts = {r.file_path: r.n for r in trimmed.groupBy("file_path").count().withColumnRenamed("count", "n").collect()}
    assert counts == {base.format(s="cohort_a", p="ID_10"): 290, base.format(s="cohort_b", p="ID_1"): 300}
    aligned = biosignals.align_recordings(trimmed)
    assert aligned.select("step").distinct().count() == 290
    vecs = biosignals.recording_vectors(aligned).collect()
    assert {(v.session, v.participant) for v in vecs} == {("cohort_a", "ID_10"), ("cohort_b", "ID_1")}
    assert all(len(v["values"]) == 290 for v in vecs)


def test_aborted_recordings_do_not_shrink_the_limits(spark):
    path = "/lake/raw/biosignal/cohort_a/ID_{}/round_1/phase3/HR.csv"
    rows = [r for i in range(5) for r in _recording(path.format(i), 100)] + _recording(path.format(9), 295)
    samples = spark.createDataFrame(rows, SCHEMAS["sensor_samples"])
    assert biosignals.length_scale(samples) == 1
    assert {r.file_path for r in biosignals.trim_recordings(samples).collect()} == {path.format(9)}


def test_roles_normalise_ids(spark):
    roster = spark.createDataFrame(
        [("a", 0, "id_7 ", 1), ("a", 1, "ID_7", 1), ("a", 2, "ID_8", 1), ("a", 3, " ID_8", 0), ("a", 4, "ID_9", None)],
        SCHEMAS["team_roster"])
    out = {r.participant: (r.role, r.lines) for r in biosignals.participant_roles(roster).collect()}
    assert out == {"ID_7": ("solver", 2), "ID_8": (None, 2), "ID_9": (None, 1)}


def test_signals_share_a_clock(spark):
    """The second file starts late and ends early, and holds a null: nothing moves in the first."""
    folder, start = "/lake/raw/biosignal/cohort_a/ID_1/round_1/phase2/", dt.datetime(2022, 3, 26, 23, 59, 58, 700_000)
    hr = [(folder + "HR.csv", i, float(i), start + dt.timedelta(seconds=i)) for i in range(4)]
    eda = [(folder + "EDA.csv", i, None if i == 3 else 1.0 + i, start + dt.timedelta(seconds=1.9 + i / 4)) for i in range(6)]
    samples = spark.createDataFrame(hr + eda + eda[:2] + [(folder + "ACC.csv", 0, 1.0, start - dt.timedelta(days=1))], SCHEMAS["sensor_samples"])
    found = {r.second: (r.hr, r.eda, r.temp) for r in biosignals.signal_timeline(samples).collect()}
    assert found == {0: (0.0, None, None), 1: (1.0, 1.0, None), 2: (2.0, pytest.approx(10 / 3), None), 3: (3.0, 6.0, None)}


def test_reactions_need_the_first_phase(spark):
    names = ["hr_mean", "eda_mean", "temp_mean", "bvp_mean"]

    def phase(participant, round_, phase, hr):
        return ("a", participant, round_, phase, hr, None, None, None, *[phase] * len(biosignals.EMOTIONS))

    schema = "session string, participant string, round int, phase int, " + ", ".join([f"{n} double" for n in names] + [f"{e} int" for e in biosignals.EMOTIONS])
    features = spark.createDataFrame([phase("ID_1", 1, 1, 60.0), phase("ID_1", 1, 2, 70.0), phase("ID_1", 2, 1, 60.0), phase("ID_1", 2, 2, 64.0),
                                      phase("ID_1", 3, 2, 99.0), phase("ID_2", 1, 1, 60.0), phase("ID_2", 1, 3, 50.0), phase("ID_3", 1, 1, 1.0), phase("ID_3", 1, 2, 2.0)], schema)
    roles = spark.createDataFrame([("a", "ID_1", "solver"), ("a", "ID_2", "instructor"), ("a", "ID_3", None)], "session string, participant string, role string")
    rows = biosignals.role_reactions(features, roles).collect()
    heart = {(r.role, r.phase): (r.changes, r.mean_change, r.sd_change) for r in rows if r.measure == "hr_mean"}
    assert heart == {("solver", 2): (2, 7.0, pytest.approx(18 ** 0.5)), ("instructor", 3): (1, -10.0, None)}
    assert {r.measure for r in rows} == {"hr_mean", *biosignals.EMOTIONS}
