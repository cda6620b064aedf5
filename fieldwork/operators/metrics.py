"""Classification metrics computed as DataFrame aggregates.

The ROC curve groups rows by distinct score first (so a score shared by many
rows is one row), then takes running totals in score order with the
range-based helper, so no single task sees every score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.ordering import running_totals


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(score, tpr, fpr, pos, neg, cum_pos, cum_neg) per distinct score,
    for the rule "positive when score >= s"."""
    grouped = df.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))
    totals = df.agg(F.sum(F.col(label).cast("long")).alias("P"),
                    F.sum((1 - F.col(label)).cast("long")).alias("N"))
    p = totals.select("P").scalar()
    n = totals.select("N").scalar()
    run = running_totals(grouped, "score", {"pos": "cum_pos", "neg": "cum_neg"}, descending=True)
    return run.select(
        "score", (F.col("cum_pos") / p).alias("tpr"), (F.col("cum_neg") / n).alias("fpr"),
        "pos", "neg", "cum_pos", "cum_neg")


def roc_auc_from_curve(curve: DataFrame, total_pos: Column, total_neg: Column) -> Column:
    """Area under the curve with ties counting half, as a scalar column:
    sum over scores of neg * (positives scored higher + pos / 2) / (P * N)."""
    pos_above = F.col("cum_pos") - F.col("pos")
    auc = curve.select(F.sum(F.col("neg") * (pos_above + 0.5 * F.col("pos"))))
    return auc.scalar() / (total_pos * total_neg)


def confusion_counts(df: DataFrame, label: str, predicted: Column) -> DataFrame:
    """One row: tp, fp, tn, fn and precision, recall, f1 and Matthews
    correlation (NULL where a denominator is zero)."""
    y = F.col(label) == 1
    p = predicted
    c = df.agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"))
    tp, fp, tn, fn = [F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn")]
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall))
    denom = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = F.when(denom > 0, (tp * tn - fp * fn) / denom)
    return c.select(
        *[F.col(x).cast("bigint").alias(x) for x in ("tp", "fp", "tn", "fn")],
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), mcc.alias("mcc"))


def log_loss(df: DataFrame, label: str, prob: Column, eps: float = 1e-15) -> Column:
    """Mean cross-entropy with clipped probabilities, as a scalar column."""
    p = F.least(F.greatest(prob, F.lit(eps)), F.lit(1 - eps))
    loss = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    return df.select(F.avg(loss)).scalar()


def top_k_accuracy(df: DataFrame, label: str, ranked: str, k: int) -> Column:
    """Share of rows whose label is among the first ``k`` of ``ranked``."""
    return F.avg(F.array_contains(F.slice(F.col(ranked), 1, k), F.col(label)).cast("double"))
