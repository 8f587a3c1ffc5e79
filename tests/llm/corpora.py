"""Small test corpora. All texts, pages and labels are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "size",
    "node",
    "root",
    "document",
    "content",
    "kept",
    "score",
    "salt",
    "a.b",
)

_SYLLABLES = "ba de ki lo mu ra se ti vo zu ñe ßo".split()
_STOP_WORDS = "the a is of and to".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows with nulls, blanks, duplicate rows, duplicate IDs and a very long text."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 90)
    shared_text = prose(rng, 100)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "one"),
        (904, "ONE"),
        (
            905,
            "naïve\u00a0café 日本語\u3000 🙂🙂 <|endoftext|> it's\u2028 \x00 \x1c end \n\n",
        ),
        (906, duplicate_text),
        (906, duplicate_text),
        (907, prose(rng, 70)),
        (907, prose(rng, 80)),
        (None, shared_text),
        (908, shared_text),
        (None, prose(rng, 60)),
        (None, None),
        (-(2**62), prose(rng, 40_000)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang[, source]])`` rows and add the conflicting columns."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return with_conflicting_columns(table(spark, full_rows, DOCUMENTS_SCHEMA))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame, checkpointed so that later stages need no Python worker."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), schema
    ).checkpoint()


def component_ids_by_brute_force(
    ids: list[int | None],
    sets: list[set],
    threshold_pct: int = 80,
    or_sets: Sequence[set] = (),
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, using all-pairs comparison.

    Two rows are linked if their Jaccard similarity in ``sets`` or ``or_sets`` meets the threshold.
    """
    labels = list(range(len(sets)))
    for feature_sets in (sets, or_sets):
        for i, left in enumerate(feature_sets):
            for j, right in enumerate(feature_sets[:i]):
                overlap = len(left & right)
                if overlap and 100 * overlap >= threshold_pct * (
                    len(left) + len(right) - overlap
                ):
                    old_label, new_label = labels[i], labels[j]
                    labels = [
                        new_label if label == old_label else label for label in labels
                    ]
    return [
        min(
            (
                row_id
                for row_id, other in zip(ids, labels)
                if other == label and row_id is not None
            ),
            default=None,
        )
        for label in labels
    ]
