"""Wearable biosignal preparation: recording catalogue, phase features, trimming and alignment.

Samples arrive as one long table keyed by file path
(``.../biosignal/<session>/<participant>/round_<r>/phase<p>/<signal>.csv``).
Keys come from the path with one regular expression, never from position in
a directory listing. Rows repeated with the same path and row index are
copies, so every job first reduces to one row per (path, row index) with an
aggregate, which Spark combines map-side.

Recordings are bounded by sensor rate times session length (at most a few
tens of thousands of samples), so windows partitioned by recording are
bounded; nothing is partitioned by session or signal alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.timefn import whole_seconds
from kestrel.operators.series import histogram
from kestrel.sources.files import read_csv_tree, tree_files, write_table
from kestrel.sources.tables import EMOTIONS

#: sampling rate in Hz of each signal file
SIGNAL_RATES = {"BVP": 64, "EDA": 4, "HR": 1, "TEMP": 4}
SIGNALS = ["BVP", "EDA", "HR", "TEMP"]
#: layout of a signal or survey file path
PATH_PATTERN = r"^.*/biosignal/([^/]+)/([^/]+)/round_([0-9]+)/phase([0-9]+)/([^/]+)\.csv$"
#: nominal recording lengths (seconds) of full and reduced data sets
NOMINAL_LENGTHS = (300, 100, 10, 1)

KEYS = ["session", "participant", "round", "phase"]


def path_keys(path: str | Column = "file_path") -> dict[str, Column]:
    """Session, participant, round, phase and file name (the signal) from a file path."""
    p = F.col(path) if isinstance(path, str) else path
    matched = p.rlike(PATH_PATTERN)

    def part(i: int) -> Column:
        return F.when(matched, F.regexp_extract(p, PATH_PATTERN, i))

    return {"session": part(1), "participant": part(2), "round": part(3).cast("int"),
            "phase": part(4).cast("int"), "signal": part(5)}


def unmatched_paths(samples: DataFrame) -> DataFrame:
    """Distinct file paths that do not follow the layout."""
    return samples.select("file_path").distinct().filter(~F.col("file_path").rlike(PATH_PATTERN))


def read_signals(spark: SparkSession, root: str) -> DataFrame:
    """All lines of the signal files under a folder tree: row_index, value, time, bad_line and file_path."""
    lines = T.StructType([T.StructField("row_index", T.LongType()), T.StructField("value", T.DoubleType()), T.StructField("time", T.TimestampNTZType())])
    return read_csv_tree(spark, root, lines, names=f"{{{','.join(SIGNALS)}}}.csv")


def signal_samples(lines: DataFrame) -> DataFrame:
    """One row per signal file and row index, with the keys from the path. Lines that don't parse and files elsewhere are left out."""
    return (lines.filter(F.col("bad_line").isNull() & F.col("file_path").rlike(PATH_PATTERN)).dropDuplicates(["file_path", "row_index"])
            .withColumns(path_keys()).select(*KEYS, "signal", "row_index", "value", "time"))


def signal_tree_job(spark: SparkSession, root: str, samples_path: str, bad_lines_path: str, stray_files_path: str) -> None:
    """Load a folder tree of signal files: write the samples, the lines that don't parse with their file, and the files outside the layout."""
    lines = read_signals(spark, root)
    write_table(signal_samples(lines), samples_path)
    write_table(lines.filter(F.col("bad_line").isNotNull()).select("file_path", "row_index", "bad_line"), bad_lines_path)
    write_table(unmatched_paths(tree_files(spark, root)), stray_files_path)


def unique_samples(samples: DataFrame) -> DataFrame:
    """One row per (file path, row index); copies share value and time."""
    return (samples.groupBy("file_path", "row_index")
            .agg(F.first("value", ignorenulls=True).alias("value"), F.min("time").alias("time")))


def _rate(signal: Column) -> Column:
    return F.element_at(F.create_map(*[x for k, v in SIGNAL_RATES.items() for x in (F.lit(k), F.lit(v))]), signal)


def signal_recordings(samples: DataFrame) -> DataFrame:
    """One row per signal file: path keys, distinct rows, null values, time span and length in seconds."""
    per_file = (unique_samples(samples).groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("value").isNull()).alias("null_values"),
                     F.min("time").alias("first_time"), F.max("time").alias("last_time")))
    keyed = per_file.withColumns(path_keys()).filter(F.col("signal").isin(SIGNALS))
    return keyed.select(*KEYS, "signal", F.col("rows").cast("long"), F.col("null_values").cast("long"),
                        "first_time", "last_time", (F.col("rows") / _rate(F.col("signal"))).cast("double").alias("seconds"))


def phase_signal_means(samples: DataFrame) -> DataFrame:
    """Per phase: mean of the non-null values of each signal file, one column per signal."""
    per_file = (unique_samples(samples).groupBy("file_path").agg(F.avg("value").alias("mean"))
                .withColumns(path_keys()).filter(F.col("signal").isin(SIGNALS)))
    wide = per_file.groupBy(*KEYS).pivot("signal", SIGNALS).agg(F.first("mean"))
    return wide.select(*KEYS, F.col("HR").alias("hr_mean"), F.col("EDA").alias("eda_mean"),
                       F.col("TEMP").alias("temp_mean"), F.col("BVP").alias("bvp_mean"))


def phase_answers(surveys: DataFrame) -> DataFrame:
    """The first answer per phase: earliest ``answered_at``, ties to the smallest scores in order."""
    keyed = surveys.withColumns(path_keys()).filter(F.col("signal") == "response")
    order = F.struct("answered_at", *EMOTIONS)
    return (keyed.groupBy(*KEYS).agg(F.min_by(F.struct(*EMOTIONS), order).alias("_a"))
            .select(*KEYS, *[F.col(f"_a.{e}").alias(e) for e in EMOTIONS]))


def phase_features(samples: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per session, participant, round and phase with a signal file: four signal means and eleven emotions."""
    return (phase_signal_means(samples).join(phase_answers(surveys), KEYS, "left")
            .select(*KEYS, "hr_mean", "eda_mean", "temp_mean", "bvp_mean", *EMOTIONS))


def phase_gaps(samples: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per surveyed phase and signal: 'absent' when no file exists, 'all_null' when it has no value."""
    files = (unique_samples(samples).groupBy("file_path")
             .agg(F.count("value").alias("_nonnull"))
             .withColumns(path_keys()).filter(F.col("signal").isin(SIGNALS))
             .select(*KEYS, "signal", "_nonnull"))
    surveyed = (surveys.withColumns(path_keys()).filter(F.col("signal") == "response")
                .select(*KEYS).distinct()
                .withColumn("signal", F.explode(F.array(*[F.lit(s) for s in SIGNALS]))))
    j = surveyed.join(files, [*KEYS, "signal"], "left")
    reason = F.when(F.col("_nonnull").isNull(), F.lit("absent")).when(F.col("_nonnull") == 0, F.lit("all_null"))
    return j.select(*KEYS, "signal", reason.alias("reason")).filter(F.col("reason").isNotNull())


def participant_roles(roster: DataFrame) -> DataFrame:
    """One role per session and participant, ids trimmed and upper-cased; disagreement gives null."""
    pid = F.upper(F.regexp_replace("participant_id", r"^\s+|\s+$", ""))
    g = (roster.withColumn("participant", pid).groupBy("session", "participant")
         .agg(F.min("puzzler").alias("_lo"), F.max("puzzler").alias("_hi"), F.count(F.lit(1)).alias("lines")))
    role = (F.when((F.col("_lo") == 1) & (F.col("_hi") == 1), F.lit("solver"))
            .when((F.col("_lo") == 0) & (F.col("_hi") == 0), F.lit("instructor")))
    return g.select("session", "participant", role.alias("role"), F.col("lines").cast("long"))


def solver_phases(features: DataFrame, roles: DataFrame) -> DataFrame:
    """Phase features of participants who are solvers in that session."""
    solvers = roles.filter(F.col("role") == "solver").select("session", "participant")
    return features.join(solvers, ["session", "participant"], "left_semi")


def phase_key_codes(features: DataFrame) -> DataFrame:
    """Session and participant as 0-based ranks among their sorted distinct values.

    Ranks are computed on the distinct-value tables (one row per session or
    participant), then joined back.
    """
    def codes(col: str, name: str) -> DataFrame:
        return (features.select(col).distinct()
                .withColumn(name, (F.row_number().over(Window.orderBy(col)) - 1).cast("int")))

    return (features.select(*KEYS).join(codes("session", "session_code"), "session")
            .join(codes("participant", "participant_code"), "participant")
            .select(*KEYS, "session_code", "participant_code"))


def extreme_phases(features: DataFrame) -> DataFrame:
    """Per session, the phase with the highest and the lowest frustration; ties to the smallest keys."""
    f = features.filter(F.col("frustrated").isNotNull())
    row = F.struct("participant", "round", "phase", "frustrated")
    g = f.groupBy("session").agg(
        F.min_by(row, F.struct(-F.col("frustrated"), "participant", "round", "phase")).alias("max"),
        F.min_by(row, F.struct("frustrated", "participant", "round", "phase")).alias("min"))
    out = g.select("session", F.explode(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("max").alias("r")),
        F.struct(F.lit("min").alias("kind"), F.col("min").alias("r")))).alias("k"))
    return out.select("session", "k.kind", "k.r.participant", "k.r.round", "k.r.phase", "k.r.frustrated")


def emotion_histogram(features: DataFrame, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of each emotion score over all phases."""
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(e).alias("emotion"), F.col(e).cast("double").alias("x")) for e in EMOTIONS])).alias("e")
    ).select("e.emotion", "e.x")
    return histogram(long, "x", ["emotion"], bins=bins)


def role_reactions(features: DataFrame, roles: DataFrame) -> DataFrame:
    """How solvers and instructors change within a round: mean and deviation of each measure's change since phase 1.

    The phases of a round are set side by side by one aggregate instead of joining the table with itself.
    """
    measures = ["hr_mean", "eda_mean", "temp_mean", "bvp_mean", *EMOTIONS]
    known = roles.filter(F.col("role").isNotNull()).select("session", "participant", "role")
    values = F.struct(*[F.col(m).cast("double").alias(m) for m in measures])
    rounds = (features.join(known, ["session", "participant"]).groupBy("role", "session", "participant", "round")
              .agg(*[F.first(F.when(F.col("phase") == p, values), ignorenulls=True).alias(f"p{p}") for p in (1, 2, 3)]))
    changes = F.array(*[F.struct(F.lit(p).alias("phase"), F.lit(m).alias("measure"), (F.col(f"p{p}.{m}") - F.col(f"p1.{m}")).alias("change"))
                        for p in (2, 3) for m in measures])
    return (rounds.select("role", F.inline(changes)).filter(F.col("change").isNotNull()).groupBy("role", "phase", "measure")
            .agg(F.count(F.lit(1)).alias("changes"), F.avg("change").alias("mean_change"), F.stddev_samp("change").alias("sd_change")))


def signal_timeline(samples: DataFrame) -> DataFrame:
    """The four signals of each phase on one clock: their means in every whole second since the phase's first sample.

    Signals are matched by time, so a late, short or absent file moves nothing in the others. Paths are
    taken apart once per file, and samples meet the table of files by their path.
    """
    files = (samples.groupBy("file_path").agg(F.min("time").alias("first_time")).withColumns(path_keys())
             .filter(F.col("signal").isin(SIGNALS)))
    starts = files.groupBy(*KEYS).agg(F.min("first_time").alias("start"))
    clock = files.join(starts, KEYS).select("file_path", *KEYS, "signal", "start")
    timed = unique_samples(samples).join(clock, "file_path").withColumn("second", whole_seconds("start", "time"))
    means = [F.avg(F.when(F.col("signal") == s, F.col("value"))).alias(s.lower()) for s in ("HR", "EDA", "TEMP", "BVP")]
    return timed.groupBy(*KEYS, "second").agg(*means)


# --------------------------------------------------------------------------- trimming and alignment

def length_scale(samples: DataFrame) -> float:
    """How much shorter than 300 s the recordings of a reduced data set are meant to be: 1, 1/3, 1/30 or 1/300.

    Decided by the longest recording, so aborted ones do not count, however many there are.
    """
    longest = signal_recordings(samples).agg(F.max("seconds")).first()[0] or NOMINAL_LENGTHS[0]
    return min(NOMINAL_LENGTHS, key=lambda s: abs(math.log(s / longest))) / NOMINAL_LENGTHS[0]


def trim_recordings(samples: DataFrame, min_s: float = 290, max_s: float = 300) -> DataFrame:
    """Drop recordings shorter than ``min_s`` seconds; keep the first ``max_s`` seconds of the rest.

    ``step`` is the 0-based rank of the row index in its recording.
    """
    uniq = unique_samples(samples).withColumn("signal", path_keys()["signal"]).filter(F.col("signal").isin(SIGNALS))
    per_rec = Window.partitionBy("file_path")
    rate = _rate(F.col("signal"))
    return (uniq.withColumn("_r", F.count(F.lit(1)).over(per_rec))
            .withColumn("step", (F.row_number().over(per_rec.orderBy("row_index")) - 1).cast("long"))
            .filter((F.col("_r") >= F.lit(float(min_s)) * rate) & (F.col("step") < F.lit(float(max_s)) * rate))
            .select("file_path", "row_index", "step", "value"))


def align_recordings(trimmed: DataFrame, signal: str = "HR", phase: int = 3) -> DataFrame:
    """Keep the steps present in every selected (signal, phase) recording.

    Counts recordings per step with an aggregate and compares with the number
    of recordings; no N-way join.
    """
    k = path_keys()
    sel = trimmed.filter((k["signal"] == signal) & (k["phase"] == phase))
    total = sel.agg(F.countDistinct("file_path").alias("_total"))
    complete = (sel.groupBy("step").agg(F.countDistinct("file_path").alias("_n"))
                .crossJoin(F.broadcast(total)).filter(F.col("_n") == F.col("_total")).select("step"))
    return sel.join(F.broadcast(complete), "step", "left_semi").select("file_path", "step", "value")


def recording_vectors(aligned: DataFrame) -> DataFrame:
    """One ordered vector of values per aligned recording (nulls kept as null elements)."""
    vec = (aligned.groupBy("file_path")
           .agg(F.array_sort(F.collect_list(F.struct("step", "value"))).alias("_v")))
    keys = path_keys()
    return vec.select(keys["session"].alias("session"), keys["participant"].alias("participant"),
                      keys["round"].alias("round"),
                      F.transform("_v", lambda s: s["value"]).alias("values"))


def role_archetypes(vectors: DataFrame, roles: DataFrame, k: int = 5) -> DataFrame:
    """Archetypal analysis (``k`` archetypes) of aligned recording vectors, fitted per role.

    ``vectors`` comes from :func:`recording_vectors`; participants without a
    solver or instructor role are left out. Null samples are replaced by the
    recording's own mean. Returns per role and archetype its curve.
    """
    from kestrel.models import archetypes

    known = roles.filter(F.col("role").isNotNull()).select("session", "participant", "role")
    rows = vectors.join(known, ["session", "participant"])
    nonnull = F.filter("values", lambda v: v.isNotNull())
    mean = F.aggregate(nonnull, F.lit(0.0), lambda s, v: s + v) / F.greatest(F.size(nonnull), F.lit(1))
    filled = rows.withColumn("values", F.transform("values", lambda v: F.coalesce(v, mean)))
    z = archetypes.fit(filled, "role", "values", k)
    out = [(g, i, [float(v) for v in arr]) for g, zz in z.items() for i, arr in enumerate(zz)]
    return vectors.sparkSession.createDataFrame(out, "role string, archetype int, values array<double>")


def phase_features_job(samples: DataFrame, surveys: DataFrame, out_path: str) -> None:
    """Write the phase feature table, replacing earlier output whole."""
    from kestrel.sources.files import write_table

    write_table(phase_features(samples, surveys), out_path)
