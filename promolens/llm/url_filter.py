"""Classify URLs by explicit rules, falling back to the likelihood ratio of two character models.

One model is trained on accepted URLs and the other on rejected URLs. A URL's score is the
difference between their per-character log-likelihoods. URLs are blocked above a threshold that is
calibrated on held-out examples.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the
path runs from there to ``?`` or ``#``. A null URL, or one without ``://``, has neither, gets a null
score and is allowed. Rows are classified independently, so duplicates get the same verdict.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from promolens.functions.expressions import aliased_columns
from promolens.llm.markov import MarkovModel, add_scores, count_ngrams
from promolens.llm.text import text_or_empty
from promolens.llm.workspace import Workspace

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "malware",
    "payday",
    "phishing",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HOLDOUT_PARTS = 4
_BINS_PER_BIT = 100


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _host() -> Column:
    host = regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host")


def _path() -> Column:
    return regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2).alias("path")


def seed_examples(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels: a URL is ``rejected`` if a word in its host is in ``keywords``."""
    has_keyword = arrays_overlap(
        split(_host(), "[^a-z]+"), lit(list(keywords)).cast("array<string>")
    )
    return pages.select("url", has_keyword.alias("rejected"))


@dataclass(frozen=True)
class UrlModel:
    """The accepted and rejected URL models, with a blocking threshold in bits per character."""

    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 4, max_grams: int = 200_000
    ) -> "UrlModel":
        """Train on ``url, rejected`` rows, holding out a quarter to calibrate the threshold.

        Examples are deduplicated, and those with a null are ignored. If the training set lacks
        either class, nothing is blocked; if the holdout set does, the threshold is 0.
        ``max_grams`` limits how much of each model is sent to tasks and does not affect scores.
        """
        host_and_path = concat(_host(), _path()).alias("string")
        deduped = (
            examples.select(host_and_path, col("rejected").alias("label"))
            .filter("string != '' AND label IS NOT NULL")
            .distinct()
        )
        is_holdout = pmod(xxhash64("string"), _HOLDOUT_PARTS) == 0
        with Workspace(examples.sparkSession, "urls") as workspace:
            deduped = workspace.store(deduped)
            ngram_counts = workspace.store(
                count_ngrams(deduped.filter(~is_holdout), order)
            )
            accepted, rejected = (
                MarkovModel.fit(ngram_counts.filter(label_filter), order, max_grams)
                for label_filter in ("NOT label", "label")
            )
            model = cls(accepted, rejected, threshold=np.inf)
            if not (len(accepted.grams) and len(rejected.grams)):
                return model
            return replace(
                model,
                threshold=_calibrate_threshold(model.score(deduped.filter(is_holdout))),
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` for the ``string`` column; higher means more like a rejected URL."""
        return add_scores(df, self.accepted, self.rejected)


def _calibrate_threshold(scored: DataFrame) -> float:
    """Return the threshold that minimizes the sum of the false positive and false negative rates.

    Ties resolve to the middle candidate. Smoothing bounds the scores, which limits the size of the
    histogram collected to the driver.
    """
    histogram = (
        scored.groupBy(ceil(col("score") * _BINS_PER_BIT).alias("bin"))
        .agg(
            *aliased_columns(accepted="count_if(NOT label)", rejected="count_if(label)")
        )
        .collect()
    )
    bins, accepted, rejected = np.array(histogram, np.int64).reshape(-1, 3).T
    if not (accepted.any() and rejected.any()):
        return 0.0
    accepted_cdf, rejected_cdf = (
        np.bincount(bins - bins.min(), counts).cumsum() / counts.sum()
        for counts in (accepted, rejected)
    )
    errors = rejected_cdf + 1 - accepted_cdf
    best_indices = np.flatnonzero(errors == errors.min())
    return float(bins.min() + best_indices[len(best_indices) // 2]) / _BINS_PER_BIT


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule, breaking ties by order in ``rules``."""
    host, path = col("host"), col("path")
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = DEFAULT_RULES
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, score, model_verdict`` for each row."""
    parsed = pages.select("page_id", _host(), _path()).withColumn(
        "string", concat("host", "path")
    )
    score = when(col("string") != "", col("score"))
    model_verdict = when(score > model.threshold, "block").otherwise("allow")
    return (
        model.score(parsed)
        .withColumn("rule", _longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", model_verdict).alias("verdict"),
            score.alias("score"),
            model_verdict.alias("model_verdict"),
        )
    )
