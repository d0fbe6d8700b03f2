"""A tree of signal files with a broken line, a stray file and a repeated row, all made up for the test."""

from __future__ import annotations

import datetime as dt

from kestrel.plans import biosignals

FILES = {
    "biosignal/cohort_a/ID_1/round_2/phase3/HR.csv": ",HR,time\n0,71.30000000000001,2021-05-03 09:00:00\n1,,2021-05-03 09:00:01.5\n1,,2021-05-03 09:00:01.5\n",
    "biosignal/cohort_a/ID_10/round_2/phase3/EDA.csv": ",EDA,time\n0,0.5,2021-05-03 09:00:00\n1,not a number,2021-05-03 09:00:00\n2,0.7\n",
    "biosignal/cohort_a/ID_10/round_2/phase3/response.csv": ",upset\n0,1\n",
    "biosignal/cohort_a/HR.csv": ",HR,time\n0,60.0,2021-05-03 09:00:00\n",
    "notes+old files/read me.txt": "nothing\n",
}


def test_good_lines_bad_lines_and_stray_files_are_told_apart(spark, tmp_path):
    root = tmp_path / "lake"
    for name, text in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    biosignals.signal_tree_job(spark, str(root), *[str(tmp_path / n) for n in ("samples", "bad", "stray")])
    samples, bad, stray = (spark.read.parquet(str(tmp_path / n)).collect() for n in ("samples", "bad", "stray"))
    start = dt.datetime(2021, 5, 3, 9)
    assert sorted(map(tuple, samples)) == [
        ("cohort_a", "ID_1", 2, 3, "HR", 0, 71.30000000000001, start), ("cohort_a", "ID_1", 2, 3, "HR", 1, None, start + dt.timedelta(seconds=1.5)),
        ("cohort_a", "ID_10", 2, 3, "EDA", 0, 0.5, start)]
    assert sorted((r.file_path.rpartition("/")[2], r.bad_line) for r in bad) == [("EDA.csv", "1,not a number,2021-05-03 09:00:00"), ("EDA.csv", "2,0.7")]
    assert sorted(r.file_path.partition("/lake/")[2] for r in stray) == ["biosignal/cohort_a/HR.csv", "notes+old files/read me.txt"]
    assert biosignals.signal_samples(biosignals.read_signals(spark, str(root))).count() == len(samples)
