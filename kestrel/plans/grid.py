"""Grid-scenario labels: binarised generator and line states, pruning, and multi-label metrics.

Each scenario row carries 20 generator and 30 line states. They are turned
into a long table ``(scenario_id, step, label, y)`` with one ``explode``, so
every per-label statistic is one ``groupBy`` instead of 50 passes. The label
list is bounded by the table's columns (50), so tables keyed by label alone
are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.series import running_totals
from kestrel.sources.tables import GEN_COLUMNS, LINE_COLUMNS

LABELS = GEN_COLUMNS + LINE_COLUMNS
ROW_KEYS = ["scenario_id", "step"]
#: a state at or above this value counts as on
THRESHOLD = 0.98
#: a label whose most frequent value covers at least this share of rows is dropped
NEAR_CONSTANT = 0.99


def scenario_rows(grid: DataFrame) -> DataFrame:
    """One row per scenario and step (rows sharing both are copies)."""
    return grid.dropDuplicates(ROW_KEYS)


def binarize(x: Column, threshold: float = THRESHOLD) -> Column:
    """1 when ``x >= threshold``, else 0; null gives 0."""
    return F.when(x >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def long_labels(rows: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """``(scenario_id, step, label, raw, y)`` for every scenario row and label."""
    cells = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("raw")) for c in labels])
    return (rows.select(*ROW_KEYS, F.explode(cells).alias("c"))
            .select(*ROW_KEYS, "c.label", "c.raw", binarize(F.col("c.raw")).alias("y")))


def label_value_counts(grid: DataFrame) -> DataFrame:
    """Frequency of each binarised value in each label, before pruning."""
    return (long_labels(scenario_rows(grid)).groupBy("label", "y")
            .agg(F.count(F.lit(1)).cast("long").alias("count")))


def near_constant_labels(grid: DataFrame) -> DataFrame:
    """Per label: its most frequent value (ties to 0), that value's share and whether it is dropped."""
    g = (long_labels(scenario_rows(grid)).groupBy("label")
         .agg(F.sum("y").alias("_ones"), F.count(F.lit(1)).alias("_n")))
    top = F.when(F.col("_ones") > F.col("_n") - F.col("_ones"), F.lit(1)).otherwise(F.lit(0))
    share = F.greatest(F.col("_ones"), F.col("_n") - F.col("_ones")) / F.col("_n")
    return g.select("label", top.cast("int").alias("top_value"), share.cast("double").alias("share"),
                    (share >= NEAR_CONSTANT).alias("dropped"))


def kept_labels(grid: DataFrame) -> DataFrame:
    return near_constant_labels(grid).filter(~F.col("dropped")).select("label")


def binarized_labels(grid: DataFrame, with_raw: bool = False) -> DataFrame:
    """Long table of binarised kept labels: one row per scenario row and kept label."""
    long = long_labels(scenario_rows(grid)).join(F.broadcast(kept_labels(grid)), "label", "left_semi")
    cols = [*ROW_KEYS, "label", "y"] + (["raw"] if with_raw else [])
    return long.select(*cols)


def label_balance(grid: DataFrame) -> DataFrame:
    """Total zeros and ones over all kept labels and scenario rows, and the number of kept labels."""
    labels = kept_labels(grid).agg(F.count(F.lit(1)).alias("labels"))
    cells = binarized_labels(grid).agg(F.count_if(F.col("y") == 0).alias("zeros"),
                                       F.count_if(F.col("y") == 1).alias("ones"))
    return labels.crossJoin(cells).select(F.col("labels").cast("long"), F.col("zeros").cast("long"),
                                          F.col("ones").cast("long"))


def split_label_families(labels_long: DataFrame) -> DataFrame:
    """Mark each label row as a 'generator' or 'line' label under its original name."""
    fam = F.when(F.col("label").startswith("gen_"), F.lit("generator")).when(F.col("label").startswith("line_"), F.lit("line"))
    return labels_long.select(*ROW_KEYS, "label", fam.alias("family"), "y")


def family_tables(labels_long: DataFrame, family: str, labels: list[str]) -> DataFrame:
    """Wide table of one family, one column per kept label under its original name."""
    fam = split_label_families(labels_long).filter(F.col("family") == family)
    return fam.groupBy(*ROW_KEYS).pivot("label", labels).agg(F.first("y"))


# --------------------------------------------------------------------------- metrics

def threshold_predictions(grid: DataFrame, cut: float = 0.5) -> DataFrame:
    """Stand-in predictions: the raw state as score (null gives 0), predicted on at ``cut``."""
    long = binarized_labels(grid, with_raw=True)
    score = F.coalesce(F.col("raw"), F.lit(0.0))
    return long.select(*ROW_KEYS, "label", "y", score.alias("score"),
                       (score >= cut).cast("int").alias("y_pred"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def classification_report(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label plus micro, macro, weighted and samples averages.

    ``pred`` has ``scenario_id, step, label, y, y_pred``.
    """
    tp = F.count_if((F.col("y") == 1) & (F.col("y_pred") == 1))
    fp = F.count_if((F.col("y") == 0) & (F.col("y_pred") == 1))
    fn = F.count_if((F.col("y") == 1) & (F.col("y_pred") == 0))
    per = pred.groupBy("label").agg(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"))
    per = per.select("label", "tp", "fp", "fn",
                     _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                     _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
                     _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
                     (F.col("tp") + F.col("fn")).alias("support"))
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    avgs = per.agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"), F.sum("support").alias("support"),
        F.avg(z("precision")).alias("mp"), F.avg(z("recall")).alias("mr"), F.avg(z("f1")).alias("mf"),
        F.sum(z("precision") * F.col("support")).alias("wp"), F.sum(z("recall") * F.col("support")).alias("wr"),
        F.sum(z("f1") * F.col("support")).alias("wf"))
    per_row = pred.groupBy(*ROW_KEYS).agg(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"))
    samples = per_row.agg(
        F.avg(F.coalesce(_ratio(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))).alias("sp"),
        F.avg(F.coalesce(_ratio(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))).alias("sr"),
        F.avg(F.coalesce(_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))).alias("sf"))
    s = F.col("support")

    def row(name: str, p: Column, r: Column, f: Column) -> Column:
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    summary = avgs.crossJoin(samples).select(F.explode(F.array(
        row("micro avg", _ratio(F.col("tp"), F.col("tp") + F.col("fp")), _ratio(F.col("tp"), F.col("tp") + F.col("fn")),
            _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", _ratio(F.col("wp"), s), _ratio(F.col("wr"), s), _ratio(F.col("wf"), s)),
        row("samples avg", F.col("sp"), F.col("sr"), F.col("sf")),
    )).alias("r")).select("r.*")
    out = per.select("label", *[F.col(c).cast("double") for c in ("precision", "recall", "f1")],
                     F.col("support").cast("long")).unionByName(summary)
    return out.select("label", *[F.col(c).cast("double") for c in ("precision", "recall", "f1")],
                      F.col("support").cast("long"))


def subset_accuracy(pred: DataFrame, rows: DataFrame) -> DataFrame:
    """Share of scenario rows whose every label is predicted right (rows without labels count as right)."""
    wrong = pred.groupBy(*ROW_KEYS).agg(F.count_if(F.col("y") != F.col("y_pred")).alias("_wrong"))
    j = rows.select(*ROW_KEYS).join(wrong, ROW_KEYS, "left")
    agg = j.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(F.col("_wrong"), F.lit(0)) == 0).alias("exact"))
    return agg.select(F.col("rows").cast("long"), F.col("exact").cast("long"),
                      _ratio(F.col("exact").cast("double"), F.col("rows")).alias("accuracy"))


def roc_curves(pred: DataFrame, score_block: float = 1024.0) -> DataFrame:
    """ROC points (one per distinct score, descending, after point 0) and trapezoid AUC per label.

    Tied scores are one point. Labels without both classes give no rows.
    Running totals use score blocks, never a window over a whole label; the
    AUC is a sum of per-point trapezoids, each known from that point's own
    counts and running totals.
    """
    pts = (pred.groupBy("label", "score")
           .agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")))
    cls = pts.groupBy("label").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("_k"))
    cls = cls.filter((F.col("P") > 0) & (F.col("N") > 0))
    cum = running_totals(pts.join(F.broadcast(cls), "label").withColumn("_one", F.lit(1)), ["label"], "score",
                         ["pos", "neg", "_one"], block=F.floor(F.col("score") * score_block), descending=True)
    cum = cum.withColumns({"fpr": F.col("neg_cum") / F.col("N"), "tpr": F.col("pos_cum") / F.col("P"),
                           "_area": (F.col("neg") / F.col("N")) * (2 * F.col("pos_cum") - F.col("pos")) / (2 * F.col("P"))})
    auc = cum.groupBy("label").agg(F.sum("_area").alias("auc"))
    points = cum.select("label", F.col("_one_cum").cast("int").alias("point"), F.col("score").alias("threshold"),
                        "fpr", "tpr")
    origin = cls.select("label", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin).join(auc, "label").select("label", "point", "threshold", "fpr", "tpr", "auc")


def binarized_labels_job(grid: DataFrame, out_path: str, families_path: str | None = None) -> None:
    """Write the kept labels in long form and, optionally, one wide table per family."""
    from kestrel.sources.files import write_table

    long = binarized_labels(grid)
    write_table(long, out_path)
    if families_path:
        saved = grid.sparkSession.read.parquet(out_path)
        kept = [r.label for r in kept_labels(grid).orderBy("label").collect()]
        for family, prefix in (("generator", "gen_"), ("line", "line_")):
            names = [x for x in kept if x.startswith(prefix)]
            if names:
                write_table(family_tables(saved, family, names), f"{families_path}/{family}")
