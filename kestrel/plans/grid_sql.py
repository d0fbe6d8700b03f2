"""Plain SQL (DuckDB dialect) stating the results of the grid-scenario label jobs."""

_LABELS = [f"gen_{i:02d}" for i in range(1, 21)] + [f"line_{i:02d}" for i in range(1, 31)]

_ROWS = "SELECT DISTINCT ON (scenario_id, step) * FROM grid_scenarios"

#: every scenario row and label with its raw state and binarised value
_LONG = "SELECT scenario_id, step, label, raw, CASE WHEN raw >= 0.98 THEN 1 ELSE 0 END AS y FROM (" + \
    " UNION ALL ".join(f"SELECT scenario_id, step, '{c}' AS label, CAST({c} AS DOUBLE) AS raw FROM ({_ROWS})"
                       for c in _LABELS) + ")"

#: value counts per label
LABEL_VALUE_COUNTS_SQL = f"SELECT label, CAST(y AS INTEGER) AS y, count(*) AS count FROM ({_LONG}) GROUP BY ALL"

#: most frequent value, share and drop flag per label
NEAR_CONSTANT_LABELS_SQL = f"""
WITH g AS (SELECT label, sum(y) AS ones, count(*) AS n FROM ({_LONG}) GROUP BY label)
SELECT label, CAST(CASE WHEN ones > n - ones THEN 1 ELSE 0 END AS INTEGER) AS top_value,
       CAST(greatest(ones, n - ones) AS DOUBLE) / n AS share,
       CAST(greatest(ones, n - ones) AS DOUBLE) / n >= 0.99 AS dropped
FROM g
"""

_KEPT = f"SELECT label FROM ({NEAR_CONSTANT_LABELS_SQL}) WHERE NOT dropped"

#: binarised kept labels in long form
BINARIZED_LABELS_SQL = f"""
SELECT scenario_id, step, label, CAST(y AS INTEGER) AS y FROM ({_LONG}) WHERE label IN ({_KEPT})
"""

#: zeros and ones over kept labels
LABEL_BALANCE_SQL = f"""
SELECT (SELECT count(*) FROM ({_KEPT})) AS labels,
       count(*) FILTER (WHERE y = 0) AS zeros, count(*) FILTER (WHERE y = 1) AS ones
FROM ({BINARIZED_LABELS_SQL})
"""

#: label family of each kept label row
SPLIT_LABEL_FAMILIES_SQL = f"""
SELECT scenario_id, step, label,
       CASE WHEN label LIKE 'gen\\_%' ESCAPE '\\' THEN 'generator' WHEN label LIKE 'line\\_%' ESCAPE '\\' THEN 'line' END
         AS family, y
FROM ({BINARIZED_LABELS_SQL})
"""

_PRED = f"""
  SELECT scenario_id, step, label, y, coalesce(raw, 0.0) AS score,
         CASE WHEN coalesce(raw, 0.0) >= 0.5 THEN 1 ELSE 0 END AS y_pred
  FROM ({_LONG}) WHERE label IN ({_KEPT})
"""

#: per-label and averaged precision, recall, F1
CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({_PRED}),
l AS (
  SELECT label, count(*) FILTER (WHERE y = 1 AND y_pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND y_pred = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND y_pred = 0) AS fn FROM p GROUP BY label),
m AS (
  SELECT label, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1, tp + fn AS support,
         tp, fp, fn FROM l),
r AS (
  SELECT scenario_id, step, count(*) FILTER (WHERE y = 1 AND y_pred = 1) AS tp,
         count(*) FILTER (WHERE y = 0 AND y_pred = 1) AS fp, count(*) FILTER (WHERE y = 1 AND y_pred = 0) AS fn
  FROM p GROUP BY ALL),
t AS (SELECT sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn, sum(support) AS support FROM m)
SELECT label, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1,
       support FROM m
UNION ALL
SELECT 'micro avg', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END, support FROM t
UNION ALL
SELECT 'macro avg', avg(coalesce(precision, 0)), avg(coalesce(recall, 0)), avg(coalesce(f1, 0)), sum(support) FROM m
UNION ALL
SELECT 'weighted avg', sum(coalesce(precision, 0) * support) / nullif(sum(support), 0),
       sum(coalesce(recall, 0) * support) / nullif(sum(support), 0),
       sum(coalesce(f1, 0) * support) / nullif(sum(support), 0), sum(support) FROM m
UNION ALL
SELECT 'samples avg', avg(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END),
       avg(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END),
       avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END), (SELECT support FROM t) FROM r
"""

#: share of rows with every kept label right
SUBSET_ACCURACY_SQL = f"""
WITH p AS ({_PRED}),
w AS (SELECT scenario_id, step, count(*) FILTER (WHERE y <> y_pred) AS wrong FROM p GROUP BY ALL),
r AS (SELECT s.scenario_id, s.step, coalesce(w.wrong, 0) AS wrong FROM ({_ROWS}) s LEFT JOIN w USING (scenario_id, step))
SELECT count(*) AS rows, count(*) FILTER (WHERE wrong = 0) AS exact,
       CAST(count(*) FILTER (WHERE wrong = 0) AS DOUBLE) / count(*) AS accuracy FROM r
"""

#: ROC points and AUC per kept label
ROC_CURVES_SQL = f"""
WITH p AS ({_PRED}),
s AS (SELECT label, score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM p GROUP BY ALL),
c AS (SELECT label, sum(pos) AS P, sum(neg) AS N FROM s GROUP BY label HAVING sum(pos) > 0 AND sum(neg) > 0),
k AS (
  SELECT s.label, s.score, c.P, c.N,
         sum(pos) OVER (PARTITION BY s.label ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY s.label ORDER BY score DESC) AS fp,
         row_number() OVER (PARTITION BY s.label ORDER BY score DESC) AS point
  FROM s JOIN c USING (label)),
pts AS (
  SELECT label, CAST(point AS INTEGER) AS point, score AS threshold, fp / N AS fpr, tp / P AS tpr FROM k
  UNION ALL SELECT label, 0, NULL, 0.0, 0.0 FROM c),
a AS (
  SELECT label, sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2) AS auc FROM (
    SELECT *, lag(fpr) OVER (PARTITION BY label ORDER BY point) AS prev_fpr,
           lag(tpr) OVER (PARTITION BY label ORDER BY point) AS prev_tpr FROM pts) GROUP BY label)
SELECT label, point, threshold, fpr, tpr, auc FROM pts JOIN a USING (label)
"""
