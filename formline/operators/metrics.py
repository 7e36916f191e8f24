"""Classification metrics of stored predictions, per model, as grouped aggregates.

Each metric is one ``groupBy`` with conditional counts, so it pre-aggregates
map-side and never moves individual predictions to one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counts(df: DataFrame, by, actual: str, predicted: str) -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    return df.filter(a.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if(a == p).alias("correct"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def accuracy(df: DataFrame, by=("model_id",), actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Rows with a known outcome (``n``) and the share predicted correctly."""
    c = _counts(df, by, actual, predicted)
    return c.select(*by, "n", (F.col("correct") / F.col("n")).alias("accuracy"))


def precision(df: DataFrame, by=("model_id",), actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """True and false positives and TP / (TP + FP), 0 when nothing is predicted positive."""
    c = _counts(df, by, actual, predicted)
    return c.select(*by, "tp", "fp", _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def confusion_matrix(df: DataFrame, by=("model_id",), actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Four rows per group, one per (actual, predicted) cell, zero cells included."""
    c = _counts(df, by, actual, predicted)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )
    return c.select(*by, F.inline(cells))


def classification_report(df: DataFrame, by=("model_id",), actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages."""
    c = _counts(df, by, actual, predicted)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    staged = c.select(
        *by,
        n,
        _ratio(tn, tn + fn).alias("p0"),
        _ratio(tn, tn + fp).alias("r0"),
        (tn + fp).alias("s0"),
        _ratio(tp, tp + fp).alias("p1"),
        _ratio(tp, tp + fn).alias("r1"),
        (tp + fn).alias("s1"),
        _ratio(tp + tn, n).alias("acc"),
    )
    p0, r0, s0, p1, r1, s1, acc = (F.col(x) for x in ("p0", "r0", "s0", "p1", "r1", "s1", "acc"))
    f0, f1_ = f1(p0, r0), f1(p1, r1)

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, n)

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support")
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1_, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1_), n),
    )
    return staged.select(*by, F.inline(rows))

ACCURACY_BY_MODEL_SQL = """
SELECT model_id, count(*) AS n, avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy
FROM match_scores WHERE actual IS NOT NULL GROUP BY model_id
"""

PRECISION_BY_MODEL_SQL = """
SELECT model_id, tp, fp, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision
FROM (
    SELECT model_id, count(*) FILTER (WHERE predicted = 1 AND actual = 1) AS tp,
           count(*) FILTER (WHERE predicted = 1 AND actual = 0) AS fp
    FROM match_scores WHERE actual IS NOT NULL GROUP BY model_id
)
"""

CONFUSION_MATRIX_BY_MODEL_SQL = """
WITH s AS (SELECT * FROM match_scores WHERE actual IS NOT NULL),
grid AS (
    SELECT m.model_id, a.v AS actual, p.v AS predicted
    FROM (SELECT DISTINCT model_id FROM s) m, (VALUES (0), (1)) a(v), (VALUES (0), (1)) p(v)
)
SELECT g.model_id, g.actual, g.predicted, count(s.model_id) AS n
FROM grid g LEFT JOIN s ON s.model_id = g.model_id AND s.actual = g.actual AND s.predicted = g.predicted
GROUP BY ALL
"""

CLASSIFICATION_REPORT_BY_MODEL_SQL = """
WITH c AS (
    SELECT model_id, count(*) AS n,
        count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
        count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
        count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
        count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
    FROM match_scores WHERE actual IS NOT NULL GROUP BY model_id
),
m AS (
    SELECT model_id, n,
        coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0, tn + fp AS s0,
        coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1, tp + fn AS s1,
        (tp + tn) / n AS acc
    FROM c
),
f AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1 FROM m
)
SELECT model_id, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_id, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_id, 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT model_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
"""
