"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two fixed base rules reject short and highly repetitive texts. The other rules tighten together
over a grid of strictness levels. The grid is fixed before any label is seen, so all labelled
documents form a holdout set for each level, as in "Learn then Test" (Angelopoulos et al., 2021):

1. A level is *certified* in a stratum if the exact binomial test rules out that it rejects more
   than ``max_false_rejection`` of the good documents that pass the base rules.
2. Levels are nested, so fixed-sequence testing from lenient to strict needs no multiple-testing
   correction. Across strata, a Bonferroni correction is applied to ``error_probability``.
3. The certified level with the fewest misclassified labelled documents is selected.

Strata with too few labels to certify any level are pooled; their guarantee applies to the pool.
If no level is certified, or a stratum has no labels, only the base rules apply.

Null text is treated as empty and fails the base rules. Null is a separate stratum. Labels with a
null id or quality are ignored, and conflicting labels resolve to good. Duplicate texts count as one
trial because they are not independent, but every row is still classified. No UDFs are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)

from promolens.functions.expressions import aliased_columns
from promolens.functions.skew import salted_left_join
from promolens.llm.joins import adaptive_left_join, salted_merge_join
from promolens.llm.quality_signals import text_counts
from promolens.llm.text import content_hash, doc_id, document_struct, text_or_empty
from promolens.llm.workspace import Workspace, store

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
_POOL = "pool"


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose ``signal``, a SQL expression over the text counts, crosses a cutoff.

    The cutoff ranges from ``lenient`` to ``strict``; their order determines which side is rejected.
    """

    name: str
    signal: str
    lenient: float
    strict: float


RULES = (
    Rule("symbols", "n_symbols / n_words", lenient=0.5, strict=0.05),
    Rule("long_words", "word_chars / n_words", lenient=20, strict=8),
    Rule("short_words", "word_chars / n_words", lenient=1.5, strict=3.5),
    Rule("repeated_lines", "n_dup_lines / n_words", lenient=0.2, strict=0.02),
    Rule("repeated_words", "n_repeat_words / n_words", lenient=0.5, strict=0.3),
    Rule("capitals", "n_capitals / word_chars", lenient=0.7, strict=0.2),
    Rule("digits", "n_digits / word_chars", lenient=0.7, strict=0.2),
)


@dataclass(frozen=True)
class QualitySettings:
    """Configuration for the quality rules, stratification columns and risk bounds."""

    rules: Sequence[Rule] = RULES
    levels: int = 20
    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    error_probability: float = 0.05
    pool_small_strata: bool = True

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0 < self.error_probability < 0.5):
            raise ValueError(
                "The risk must lie in (0, 1) and its error probability in (0, 0.5)."
            )
        if self.levels < 2:
            raise ValueError("The ladder needs at least two levels.")


def assess_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed``, ``kept`` and stratum ``level``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Texts are scanned once.
    """
    return _apply_cutoffs(
        store(grade_documents(docs, settings)), labels, settings
    ).drop("case_key")


def filter_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all input columns."""
    with Workspace(docs.sparkSession, "quality") as workspace:
        assessed = _apply_cutoffs(
            workspace.store(grade_documents(docs, settings)), labels, settings
        )
        rejected_keys = store(
            assessed.filter("NOT kept").select("case_key", "kept").distinct()
        )
    keyed_docs = docs.select(document_struct(), _stratum_text_key(settings))
    joined = salted_merge_join(
        keyed_docs, rejected_keys, "case_key", salt_by="document.doc_id"
    )
    return joined.filter("kept IS NULL").select("document.*")


def _stratum(settings: QualitySettings) -> Column:
    return to_json(struct(*settings.strata))


def _stratum_text_key(settings: QualitySettings) -> Column:
    """Hash the stratum and text, which together determine whether a row is kept."""
    return content_hash(concat(_stratum(settings), text_or_empty())).alias("case_key")


def grade_documents(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute each row's counts and ``failing_level``, the most lenient level that rejects it."""
    doc_counts = docs.select(
        doc_id(),
        text_counts(text_or_empty()).alias("counts"),
        _stratum(settings).alias("stratum"),
        _stratum_text_key(settings),
    ).select("doc_id", "counts.*", "stratum", "case_key")

    def compute_failing_level(rule: Rule) -> Column:
        step = (rule.strict - rule.lenient) / (settings.levels - 1)
        return floor((expr(rule.signal) - rule.lenient) / step) + 2

    min_failing_level = least(
        lit(settings.levels + 1), *map(compute_failing_level, settings.rules)
    )
    return doc_counts.withColumn("base_failed", expr(BASE_FAILED)).withColumn(
        "failing_level",
        when(col("base_failed"), 0).otherwise(greatest(min_failing_level, lit(1))),
    )


def _apply_cutoffs(
    graded: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    stratum_levels = choose_cutoffs(graded, labels, settings).select("stratum", "level")
    passthrough_columns = graded.drop("stratum", "case_key", "failing_level").columns
    return adaptive_left_join(
        graded, stratum_levels, "stratum", salt_by="doc_id, case_key"
    ).selectExpr(
        *passthrough_columns,
        "failing_level > coalesce(level, 0) AS kept",
        "coalesce(level, 0) AS level",
        "case_key",
    )


def choose_cutoffs(
    graded: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return one row of cutoffs for each stratum that has a certified level.

    ``graded`` must be a materialized result of :func:`grade_documents`. The output columns are
    ``stratum, pooled, level, cutoffs, n_good, good_rejected, p_value``.
    """
    with Workspace(graded.sparkSession, "cutoffs") as workspace:
        label_counts = workspace.store(_count_labels(graded, labels))
        families = _pool_small_strata(label_counts, settings)
        n_tests = max(families.select("family").distinct().count(), 1)
        certified = _test_levels(families, settings).filter(
            col("p_value") <= settings.error_probability / n_tests
        )
        strictness = (col("level") - 1) / (settings.levels - 1)
        cutoffs = [
            (rule.lenient + strictness * (rule.strict - rule.lenient)).alias(rule.name)
            for rule in settings.rules
        ]
        stratum_to_family = families.select("stratum", "family").distinct()
        return store(
            stratum_to_family.join(_select_best_levels(certified), "family").select(
                "stratum",
                (col("family") == _POOL).alias("pooled"),
                "level",
                struct(*cutoffs).alias("cutoffs"),
                "n_good",
                "good_rejected",
                "p_value",
            )
        )


def _count_labels(graded: DataFrame, labels: DataFrame) -> DataFrame:
    """Count distinct good and bad texts by stratum and first failing level."""
    doc_labels = labels.groupBy(doc_id()).agg(
        *aliased_columns(is_good="max(quality = 1)")
    )
    eligible = graded.filter("NOT base_failed").select(
        "doc_id", "case_key", "stratum", "failing_level"
    )
    return (
        salted_left_join(eligible, doc_labels, "doc_id", salt_by="case_key")
        .filter("is_good IS NOT NULL")
        .groupBy("case_key", "stratum", "failing_level")
        .agg(*aliased_columns(is_good="max(is_good)"))
        .groupBy("stratum", "failing_level")
        .agg(*aliased_columns(good="count_if(is_good)", bad="count_if(NOT is_good)"))
    )


def _pool_small_strata(label_counts: DataFrame, settings: QualitySettings) -> DataFrame:
    """Add ``family``: the stratum, or the pool if too small to certify even with no rejections."""
    if not settings.pool_small_strata:
        return label_counts.withColumn("family", col("stratum"))
    significance = settings.error_probability / max(
        label_counts.select("stratum").distinct().count(), 1
    )
    min_good_labels = math.log(significance) / math.log1p(-settings.max_false_rejection)
    has_enough_labels = (
        F.sum("good").over(Window.partitionBy("stratum")) >= min_good_labels
    )
    return label_counts.withColumn(
        "family", when(has_enough_labels, col("stratum")).otherwise(_POOL)
    )


def _test_levels(families: DataFrame, settings: QualitySettings) -> DataFrame:
    level_stats = (
        families.withColumn("level", explode(sequence(lit(1), lit(settings.levels))))
        .groupBy("family", "level")
        .agg(
            *aliased_columns(
                n_good="sum(good)",
                good_rejected="sum(if(failing_level <= level, good, 0))",
                mistakes="sum(if(failing_level <= level, good, bad))",
            )
        )
    )
    risk = settings.max_false_rejection
    rejected = col("good_rejected")
    trials = col("n_good")
    # At or above the mean, the CDF is at least 0.5, so the level cannot be certified.
    p_value = when(rejected < trials * risk, binomial_cdf(rejected, trials, risk))
    return level_stats.withColumn("p_value", p_value)


def _select_best_levels(certified: DataFrame) -> DataFrame:
    """Select each family's level with the fewest errors; on ties, the median is the most robust."""
    family_window = Window.partitionBy("family")
    return (
        certified.withColumn("fewest", F.min("mistakes").over(family_window))
        .filter("mistakes = fewest")
        .withColumn("ties", count("*").over(family_window))
        .withColumn("place", row_number().over(family_window.orderBy("level")))
        .filter("place = ties DIV 2 + 1")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF, summing in log space to avoid underflow."""
    log_odds = math.log(probability) - math.log1p(-probability)

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k + 1) / k) + log_odds
        log_total = greatest(log_pmf, acc["total"]) + log1p(
            exp(-F.abs(log_pmf - acc["total"]))
        )
        return struct(log_pmf.alias("term"), log_total.alias("total"))

    log_pmf_zero = trials * math.log1p(-probability)
    initial = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    log_cdf = aggregate(sequence(lit(1), successes), initial, add_term)["total"]
    return exp(when(successes > 0, log_cdf).otherwise(log_pmf_zero))
