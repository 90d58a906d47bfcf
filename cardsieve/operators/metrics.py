"""Evaluation metrics for fraud scores: confusion counts, ROC and PR curves, and their AUCs.

Rows without a label or a finite score are excluded. Rows with tied scores share one curve point.
PR AUC uses the trapezoidal rule starting from (recall 0, precision 1); it is neither average
precision nor MLlib's `areaUnderPR`, which uses a different starting point. An AUC is null if either
class is absent.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from cardsieve.functions.values import is_finite
from cardsieve.operators.ordered import with_running_aggregates
from cardsieve.operators.sketches import quantile_cuts
from cardsieve.operators.skew import join_lookup
from cardsieve.runtime import checkpoint, create_small_df
from cardsieve.schema import LABEL, RISK_SCORE, TXN_ID

DECISION_THRESHOLD = 0.5

CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def is_flagged(score: Column) -> Column:
    """Return the hard prediction: fraud if the score is strictly above 0.5."""
    return score > DECISION_THRESHOLD


def has_label_and_score(label: str = LABEL, score: str = RISK_SCORE) -> Column:
    """Return whether a row has both a label and a finite score. Never null."""
    return col(label).isNotNull() & col(score).isNotNull() & is_finite(col(score))


def confusion_counts(label: str = LABEL, score: str = RISK_SCORE) -> list[Column]:
    """Build the `tn`, `fp`, `fn` and `tp` aggregates over rows with a label and a finite score."""
    actual = when(has_label_and_score(label, score), col(label).cast("int"))
    predicted = is_flagged(col(score)).cast("int")
    return [
        count_if((actual == a) & (predicted == p)).alias(cell)
        for cell, (a, p) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(
    df: DataFrame, label: str = LABEL, score: str = RISK_SCORE
) -> DataFrame:
    """Return the confusion matrix as four (`actual`, `predicted`, `n`) rows, including zeros."""
    cells = (
        struct(lit(a).alias("actual"), lit(p).alias("predicted"), col(cell).alias("n"))
        for cell, (a, p) in CONFUSION_CELLS.items()
    )
    counts_df = df.filter(has_label_and_score(label, score)).agg(
        *confusion_counts(label, score)
    )
    return counts_df.select(inline(array(*cells)))


def hard_prediction_report(
    df: DataFrame, label: str = LABEL, score: str = RISK_SCORE
) -> DataFrame:
    """Return one row with the confusion counts, ROC AUC and PR AUC of the 0/1 predictions.

    Each curve has a single interior point, so both AUCs can be derived from the four counts.
    """
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    recall = tp / (tp + fn)
    precision = coalesce(try_divide(tp, tp + fp), lit(1.0))
    fraud_rate = (tp + fn) / (tn + fp + fn + tp)
    pr_area = recall * (1 + precision) / 2 + (1 - recall) * (precision + fraud_rate) / 2
    has_both_classes = (tp + fn > 0) & (tn + fp > 0)
    return df.agg(*confusion_counts(label, score)).withColumns(
        {
            "roc_auc": when(has_both_classes, (recall + tn / (tn + fp)) / 2),
            "pr_auc": when(has_both_classes, pr_area),
        }
    )


def score_calibration(
    df: DataFrame, label: str = LABEL, score: str = RISK_SCORE, bins: int = 20
) -> DataFrame:
    """Return the mean score and observed fraud rate for each non-empty score bin in [0, 1].

    A 0.5 threshold is only meaningful where the two agree. Out-of-range scores are assigned to the
    nearest bin.
    """
    clamped = least(greatest(score, lit(0.0)), lit(1.0))
    bin_index = least(floor(clamped * bins), lit(bins - 1)).cast("int")
    return (
        df.filter(has_label_and_score(label, score))
        .groupBy(bin_index.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            count_if(col(label).cast("boolean")).alias("n_fraud"),
            avg(score).alias("mean_score"),
        )
        .withColumn("fraud_rate", col("n_fraud") / col("n_rows"))
    )


def _class_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    is_fraud = col(label).cast("boolean")
    return (
        df.filter(has_label_and_score(label, score))
        .groupBy(*by, col(score).cast("double").alias("threshold"))
        .agg(count_if(is_fraud).alias("fraud"), count_if(~is_fraud).alias("honest"))
    )


def _cumulative_class_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per class at each distinct score, above it (`_before`) and overall (`_total`)."""
    counts_df = _class_counts(df, label, score, by).withColumn(
        "descending", -col("threshold")
    )
    sums = {"fraud": col("fraud"), "honest": col("honest")}
    tp = col("fraud_before") + col("fraud")
    fp = col("honest_before") + col("honest")
    return with_running_aggregates(
        counts_df, by, ["descending"], sums=sums, few_groups=True
    ).withColumns(
        {
            "tp": tp,
            "fp": fp,
            "n_flagged": tp + fp,
            "precision": tp / (tp + fp),
            "recall": try_divide(tp, "fraud_total"),
            "fpr": try_divide(fp, "honest_total"),
            "f1": 2 * tp / (tp + fp + col("fraud_total")),
        }
    )


def precision_recall_curve(
    df: DataFrame, label: str = LABEL, score: str = RISK_SCORE
) -> DataFrame:
    """Return precision and recall at each distinct score (inclusive), and with no rows flagged."""
    points_df = _cumulative_class_counts(df, label, score).select(
        "n_flagged", "threshold", "tp", "precision", "recall"
    )
    schema = (
        "n_flagged bigint, threshold double, tp bigint, precision double, recall double"
    )
    return points_df.union(
        create_small_df(df.sparkSession, [(0, None, 0, 1.0, 0.0)], schema)
    )


def roc_curve(df: DataFrame, label: str = LABEL, score: str = RISK_SCORE) -> DataFrame:
    """Return the true and false positive rates at each distinct score, plus the origin."""
    points_df = _cumulative_class_counts(df, label, score).select(
        "n_flagged", "threshold", col("recall").alias("tpr"), "fpr"
    )
    schema = "n_flagged bigint, threshold double, tpr double, fpr double"
    return points_df.union(
        create_small_df(df.sparkSession, [(0, None, 0.0, 0.0)], schema)
    )


def best_threshold(
    df: DataFrame, label: str = LABEL, score: str = RISK_SCORE
) -> DataFrame:
    """Return the highest threshold that maximizes F1, or no rows if there is no fraud."""
    return (
        _cumulative_class_counts(df, label, score)
        .filter(col("fraud") > 0)
        .select(
            "threshold",
            (col("honest_total") - col("fp")).alias("tn"),
            "fp",
            (col("fraud_total") - col("tp")).alias("fn"),
            "tp",
            "precision",
            "recall",
            "f1",
        )
        .orderBy(desc("f1"), desc("threshold"))
        .limit(1)
    )


def with_curve_point(
    df: DataFrame, label: str = LABEL, score: str = RISK_SCORE
) -> DataFrame:
    """Join each row of a materialized table to the ROC and PR curve point at its score.

    Adds `n_flagged`, `tp`, `precision`, `recall`, `fpr` and `f1`, plus `is_best`, which marks the
    rows at the threshold selected by `best_threshold`.
    """
    metric_cols = ("n_flagged", "tp", "precision", "recall", "fpr", "f1")
    thresholds_df = _cumulative_class_counts(df, label, score)
    points_df = checkpoint(
        thresholds_df.select(col("threshold").alias(score), *metric_cols)
    )
    best_score = (
        points_df.filter("tp > 0").agg(max_by(score, struct("f1", score))).first()[0]
    )
    is_best = coalesce(col(score) == lit(best_score), lit(False))
    return join_lookup(df, points_df, [score], TXN_ID).withColumn("is_best", is_best)


def _area_aggregates() -> list[Column]:
    """Build trapezoidal AUC aggregates. Each row includes its previous point, avoiding a lag."""
    positives = col("fraud")
    negatives = col("honest")
    tp_before = col("fraud_before")
    fp_before = col("honest_before")
    precision_before = coalesce(try_divide(tp_before, tp_before + fp_before), lit(1.0))
    precision = (tp_before + positives) / (
        tp_before + positives + fp_before + negatives
    )
    flagged = is_flagged(col("threshold"))

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    n_positive = sum_or_zero(positives)
    n_negative = sum_or_zero(negatives)
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    roc_area = F.sum(negatives * (tp_before + positives / 2)) / (
        n_positive.cast("double") * n_negative
    )
    pr_area = F.sum(positives * (precision_before + precision) / 2) / n_positive
    return [
        (n_positive + n_negative).alias("n_rows"),
        n_positive.alias("n_fraud"),
        sum_or_zero(when(~flagged, negatives)).alias("tn"),
        sum_or_zero(when(flagged, negatives)).alias("fp"),
        sum_or_zero(when(~flagged, positives)).alias("fn"),
        sum_or_zero(when(flagged, positives)).alias("tp"),
        when(has_both_classes, roc_area).alias("roc_auc"),
        when(has_both_classes, pr_area).alias("pr_auc"),
    ]


def curve_areas(
    df: DataFrame, label: str = LABEL, score: str = RISK_SCORE, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows`, `n_fraud`, confusion counts and exact ROC and PR AUCs per `by` group."""
    thresholds_df = _cumulative_class_counts(df, label, score, by).drop("tp", "fp")
    return thresholds_df.groupBy(*by).agg(*_area_aggregates())


def _raw_and_thresholded_areas(
    df: DataFrame, label: str, score: str, auc_col: str
) -> DataFrame:
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    raw_df = curve_areas(df, label, score).select(
        lit("raw").alias("scoring"), "n_rows", "n_fraud", auc_col
    )
    thresholded_df = hard_prediction_report(df, label, score)
    return raw_df.union(
        thresholded_df.select(lit("hard"), tn + fp + fn + tp, fn + tp, auc_col)
    )


def roc_auc(df: DataFrame, label: str = LABEL, score: str = RISK_SCORE) -> DataFrame:
    """Return the exact ROC AUC, with one row for `raw` scores and one for `hard` predictions."""
    return _raw_and_thresholded_areas(df, label, score, "roc_auc")


def pr_auc(df: DataFrame, label: str = LABEL, score: str = RISK_SCORE) -> DataFrame:
    """Return the exact PR AUC, with one row for `raw` scores and one for `hard` predictions."""
    return _raw_and_thresholded_areas(df, label, score, "pr_auc")


def metrics_by_segment(
    df: DataFrame,
    segments: Mapping[str, Column],
    label: str = LABEL,
    score: str = RISK_SCORE,
) -> DataFrame:
    """Return confusion counts and both AUCs for each value of each segment, including null."""
    by = ["segment", "segment_value"]
    segment_cols = (
        value.cast("string").alias(name) for name, value in segments.items()
    )
    unpivoted_df = df.select(label, score, *segment_cols).unpivot(
        [label, score], list(segments), *by
    )
    return curve_areas(unpivoted_df, label, score, by).select(
        *by, *CONFUSION_CELLS, "roc_auc", "pr_auc"
    )


def approx_curve_areas(
    df: DataFrame, label: str = LABEL, score: str = RISK_SCORE, steps: int = 4096
) -> DataFrame:
    """Approximate both AUCs in two scans with no large shuffle, regardless of score cardinality.

    Scores are bucketed at `steps` quantiles of the fraud rows' scores. Each boundary value gets its
    own bucket, so heavily tied scores stay exact. Every other bucket then adds at most about
    `1 / steps` to recall. This bounds the ROC AUC error by about `1 / steps` and the PR AUC error
    by about `ln(steps) / steps`, regardless of class imbalance.
    """
    valid_df = df.filter(has_label_and_score(label, score)).select(
        col(label).cast("boolean").alias("label"), (col(score) + 0.0).alias("score")
    )
    quantiles = quantile_cuts(
        valid_df.filter("label"), col("score"), steps, 2 * steps
    ) or [0.0]
    edges = {
        -math.inf,
        math.inf,
        *quantiles,
        *(math.nextafter(q, math.inf) for q in quantiles),
    }
    bucketizer = Bucketizer(splits=sorted(edges), inputCol="score", outputCol="bucket")
    bucketed_df = bucketizer.transform(valid_df)

    # There is one row per bucket, so this unpartitioned window has at most `2 * steps` rows.
    window = Window.orderBy(desc("threshold"))
    preceding_counts = {
        f"{name}_before": F.sum(name).over(window) - col(name)
        for name in ("fraud", "honest")
    }
    return (
        _class_counts(bucketed_df, "label", "bucket", ())
        .withColumns(preceding_counts)
        .agg(*_area_aggregates())
        .select(
            "n_rows",
            "n_fraud",
            col("roc_auc").alias("approx_roc_auc"),
            col("pr_auc").alias("approx_pr_auc"),
        )
    )
