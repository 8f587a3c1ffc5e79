"""Exact evaluation metrics for any number of groups of predictions in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from promolens.functions.expressions import aliased_columns, ratio_or_zero
from promolens.functions.frames import literal_table, union_all

DECISION_THRESHOLD = 0.5

# Bin scores on the log-odds scale, which also separates those concentrated near 0 or 1.
_BANDS_PER_LOGIT = 2048
_BOUNDED_SCORE = "least(greatest(score, 1e-30), 1 - 1e-16)"
_BAND = f"floor((ln({_BOUNDED_SCORE}) - log1p(-{_BOUNDED_SCORE})) * {_BANDS_PER_LOGIT})"


def with_overall_scope(df: DataFrame) -> DataFrame:
    """Duplicate each row, with ``scope`` set to its offer id in one copy and 'all' in the other."""
    return df.selectExpr("*", "explode(array(offer_id, 'all')) AS scope")


def _merge_in_order(
    partial_aggs: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge ordered partial aggregates; the positives of each outrank all preceding negatives."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"
    counts = {name: f"sum({name})" for name in ("tp", "fp", "fn", "tn")}
    return (
        partial_aggs.selectExpr(
            "*", f"sum(fp + tn) {window} - (fp + tn) AS failures_below"
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                **counts, wins="sum(wins + double(tp + fn) * failures_below)"
            )
        )
    )


def classification_metrics(
    df: DataFrame, keys: Sequence[str], label: str, score: str
) -> DataFrame:
    """Compute confusion matrix counts, precision, recall, F1 and two ROC AUC values per group.

    ``auc_label`` uses the 0/1 predictions and ``auc_score`` the raw scores, with ties counting as
    half. Pairs are counted within narrow score bins first and then across bins, so no task has
    to sort a whole group.
    """
    predicted_positive = f"score > {DECISION_THRESHOLD}"
    n_positives = "count_if(label = 1)"
    n_negatives = "count_if(label = 0)"
    counts_by_score = (
        df.selectExpr(*keys, f"{label} AS label", f"double({score}) AS score")
        .groupBy(*keys, "score")
        .agg(
            *aliased_columns(
                band=_BAND,
                tp=f"if({predicted_positive}, {n_positives}, 0)",
                fp=f"if({predicted_positive}, {n_negatives}, 0)",
                fn=f"if({predicted_positive}, 0, {n_positives})",
                tn=f"if({predicted_positive}, 0, {n_negatives})",
                wins=f"0.5D * {n_positives} * {n_negatives}",
            )
        )
    )
    counts_by_bin = _merge_in_order(counts_by_score, [*keys, "band"], "score")
    return _merge_in_order(counts_by_bin, keys, "band").selectExpr(
        "* EXCEPT (wins)",
        f"{ratio_or_zero('tp', 'tp + fp')} AS precision",
        f"{ratio_or_zero('tp', 'tp + fn')} AS recall",
        f"{ratio_or_zero('2 * tp', '2 * tp + fp + fn')} AS f1",
        "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2 AS auc_label",
        "try_divide(wins, double(tp + fn) * (fp + tn)) AS auc_score",
    )


def classification_metrics_by_offer(df: DataFrame, label: str, score: str) -> DataFrame:
    """Compute classification metrics per offer and for 'all', which is reported even if empty."""
    placeholder_df = literal_table(df.sparkSession, [{"scope": "all"}], "scope STRING")
    scoped_df = union_all([with_overall_scope(df), placeholder_df])
    return classification_metrics(scoped_df, ["scope"], label, score)


def regression_metrics(
    df: DataFrame, keys: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Compute row count, MSE and R squared per group; R squared is null for constant labels."""
    mse = f"avg(({label} - {prediction}) * ({label} - {prediction}))"
    r2 = f"if(min({label}) < max({label}), 1 - try_divide({mse}, var_pop({label})), NULL)"
    return df.groupBy(*keys).agg(*aliased_columns(n="count(*)", mse=mse, r2=r2))


def pivot_metrics(
    metrics: DataFrame, keys: Sequence[str], side: str, **columns: tuple[str, str]
) -> DataFrame:
    """Pivot metrics on the column named by ``side``.

    Each ``name=(value, sql)`` adds a column that evaluates ``sql`` on the row matching ``value``.
    """
    agg_exprs = {
        name: f"max({sql}) FILTER (WHERE {side} = '{value}')"
        for name, (value, sql) in columns.items()
    }
    return metrics.groupBy(*keys).agg(*aliased_columns(**agg_exprs))
