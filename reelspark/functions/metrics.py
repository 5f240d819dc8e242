"""Binary-classification metrics from one pass of confusion counts.

Every metric is derived from four counts ``n<label><prediction>`` gathered by
one aggregate (partial aggregation on each executor, then a single tiny
merge), so evaluation never shuffles the scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_COLUMNS = ["n00", "n01", "n10", "n11"]


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction", rows: str | None = None) -> DataFrame:
    """One row ``n00, n01, n10, n11``: rows per (actual, predicted) class. ``rows``
    names a column with the number of rows that each one stands for."""
    lab, pred, number = F.col(label), F.col(prediction), F.col(rows) if rows else F.lit(1)
    cells = []
    for a in (0, 1):
        for p in (0, 1):
            hit = (lab == a) & (pred == p)
            cells.append(F.coalesce(F.sum(F.when(hit, number).otherwise(0)), F.lit(0)).cast("bigint").alias(f"n{a}{p}"))
    return df.agg(*cells)


def _ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def metric_columns() -> list[Column]:
    """accuracy, f1_score, precision, recall_score over columns n00..n11.

    Class weights are each class's share of actual labels; a zero denominator
    gives 0, as does an empty input.
    """
    n00, n01, n10, n11 = (F.col(c) for c in COUNT_COLUMNS)
    n = n00 + n01 + n10 + n11
    per_class = []
    for tp, fp, fn, support in ((n00, n10, n01, n00 + n01), (n11, n01, n10, n10 + n11)):
        per_class.append({
            "w": _ratio(support, n),
            "precision": _ratio(tp, tp + fp),
            "recall": _ratio(tp, tp + fn),
            "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        })
    weighted = {
        m: per_class[0]["w"] * per_class[0][m] + per_class[1]["w"] * per_class[1][m]
        for m in ("precision", "recall", "f1")
    }
    return [
        _ratio(n00 + n11, n).alias("accuracy"),
        weighted["f1"].alias("f1_score"),
        weighted["precision"].alias("precision"),
        weighted["recall"].alias("recall_score"),
    ]


def evaluate(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row of the four reported metrics over labelled predictions."""
    return confusion_counts(df, label, prediction).select(*metric_columns())
