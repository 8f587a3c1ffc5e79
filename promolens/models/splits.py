"""Deterministic holdout splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from promolens.functions.expressions import uniform_draw
from promolens.settings import SEED

TEST_FRACTION = 0.2
FOLDS = 3


def holdout_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training rows, a cross-validation ``fold``.

    Both are derived from a hash of ``key_cols``, so they need no shuffle and do not depend on row
    order or partitioning.
    """
    draw_sql = uniform_draw(key_cols, seed)
    fold_sql = f"least(int(({draw_sql} - {test_fraction}D) / {1 - test_fraction}D * {FOLDS}), {FOLDS - 1})"
    return df.selectExpr(
        "*",
        f"if({draw_sql} < {test_fraction}D, 'test', 'train') AS split",
        f"if({draw_sql} < {test_fraction}D, NULL, {fold_sql}) AS fold",
    )


def training_folds(held_out: int | None) -> tuple[int, ...]:
    """Return all folds except ``held_out``, or every fold if it is None."""
    return tuple(fold for fold in range(FOLDS) if fold != held_out)


def fold_literal(fold: int | None) -> str:
    """Return the SQL literal for a fold index, or a typed NULL for None."""
    return "int(NULL)" if fold is None else str(fold)


def label_validation_split(scored_df: DataFrame) -> DataFrame:
    """Label scored training rows as validation or training rows for their ``held_out`` fold.

    ``fold`` becomes the held-out fold; ``side`` is 'valid' for rows in it and 'train' otherwise.
    """
    return scored_df.filter("split = 'train'").selectExpr(
        "* EXCEPT (fold, held_out)",
        "if(fold = held_out, 'valid', 'train') AS side",
        "held_out AS fold",
    )
