import random
from collections import Counter

import numpy as np
import pytest

from promolens.llm.components import connected_components
from promolens.llm.near_duplicates import (
    count_links,
    drop_near_duplicates,
    group_near_duplicates,
)
from promolens.llm.voronoi import Region
from promolens.llm.workspace import Workspace
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    component_ids_by_brute_force,
    make_edge_case_texts,
    prose,
    table,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def assert_grouped_like_brute_force(spark, rows, **options):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    expected = zip(
        ids, map(len, shingle_sets), component_ids_by_brute_force(ids, shingle_sets)
    )
    actual = group_near_duplicates(documents(spark, rows), **options).collect()
    assert Counter(row[:3] for row in actual) == Counter(expected)


def family(rng: random.Random, n_words: int, n_texts: int, max_edits: int) -> list[str]:
    """Generate variants by repeatedly editing earlier ones, so similarity varies around the threshold."""
    texts = [prose(rng, n_words)]
    while len(texts) < n_texts:
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randint(1, max_edits))
        )
    return texts


@pytest.mark.parametrize("seed", range(6))
def test_region_components_match_brute_force(seed):
    rng = random.Random(seed)
    sets = [set(rng.sample(range(300), 30)) for _ in range(8)]
    while len(sets) < 400:
        parent = rng.choice(sets)
        sets.append(
            set(rng.sample(sorted(parent), len(parent) - 3) + rng.sample(range(300), 4))
        )
    region = Region(
        np.array([x for s in sets for x in s]), np.array([len(s) for s in sets]), 80
    )
    region.join()
    assert region.labels.tolist() == component_ids_by_brute_force(
        list(range(len(sets))), sets
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(999, n) for n in range(100, 160)], (500, 500)]
    with Workspace(spark, "test") as workspace:
        roots = connected_components(
            table(spark, edges, "node long, other long"), workspace
        ).collect()
    assert dict(roots) == {n: 0 for n in range(1, 40)} | {
        n: 100 for n in [*range(101, 160), 999]
    }


def test_edge_cases_and_borderline_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    unique_words = [f"w{n}" for n in range(60)]
    boilerplate = prose(rng, 40)
    texts = [
        *[text for size in (30, 80, 200) for text in family(rng, size, 30, size // 25)],
        *[f"{boilerplate} {prose(rng, size)}" for size in range(1, 14)],
        *[" ".join(unique_words[:size]) for size in (8, 9)],
        *[" ".join(unique_words[20 : 20 + size]) for size in (19, 23)],
        "É a b",
        "é A\n\nB",
        "é a b",
        "a b c d",
        "a b c d e",
    ]
    assert_grouped_like_brute_force(spark, [*enumerate(texts), *make_edge_case_texts()])


@pytest.mark.parametrize("close_copies", [0, 400])
def test_regions_split_across_tasks_match_brute_force(
    spark, no_broadcasts, close_copies
):
    rng = random.Random(7)
    texts = family(rng, 120, 150, 3)
    texts += [apply_random_edits(rng, texts[0], 1) for _ in range(close_copies)]
    assert_grouped_like_brute_force(spark, list(enumerate(texts)), chunk_items=700)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(8)
    text = prose(rng, 200)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, apply_random_edits(rng, text, 1)),
            (2, text),
            *make_edge_case_texts(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [
        2,
        900,
        901,
        902,
        903,
        905,
        906,
        907,
        907,
        908,
        None,
        None,
        -(2**62),
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


def test_links_are_counted_once_across_regions_and_tiles(spark):
    rng = random.Random(20)
    texts = family(rng, 120, 200, 2)
    rows = [*enumerate(texts + texts[:30]), *make_edge_case_texts()]
    shingle_sets = [shingles(text) for _, text in rows]
    expected = [
        (
            doc_id,
            sum(5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets if a & b)
            - bool(a),
        )
        for (doc_id, _), a in zip(rows, shingle_sets)
    ]
    actual = count_links(documents(spark, rows), chunk_items=6000).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
