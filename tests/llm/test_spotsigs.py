import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from promolens.llm import spotsigs
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    component_ids_by_brute_force,
    make_edge_case_texts,
    prose,
    table,
)
from tests.llm.test_near_duplicates import shingles


def spark_hash(chain: tuple) -> int:
    value = 42
    for word in chain:
        value = xxh64_intdigest(word.encode(), seed=value)
    return (value ^ 2**63) - 2**63


def signatures(text: str | None, distance: int = 2, length: int = 3) -> set[tuple]:
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    skip_words = {*spotsigs.ANCHORS, *spotsigs.STOP_WORDS}
    span = distance * length
    content_words = [word for word in tokens if word not in skip_words]
    result, covered, position = set(), set(), 0
    for token in tokens:
        if token in spotsigs.ANCHORS and position + span <= len(content_words):
            result.add(
                (
                    token,
                    *content_words[
                        position + distance - 1 : position + span : distance
                    ],
                )
            )
            covered.update(range(position, position + span))
        position += token not in skip_words
    result = result or {("whole", *tokens)}
    chains = [
        tuple(content_words[i : i + span + 1 : distance])
        for i in range(len(content_words))
    ]
    for start in range(len(content_words) - 2 * span + 1):
        if covered.isdisjoint(range(start, start + 2 * span)):
            result.add(min(chains[start : start + span], key=spark_hash))
    return result


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second)


@pytest.mark.parametrize("distance, length", [(2, 3), (1, 2)])
def test_signature_jaccard_similarity_matches_reference(spark, distance, length):
    rng = random.Random(9)
    text = prose(rng, 300)
    pairs = [(text, apply_random_edits(rng, text, n)) for n in (0, 5, 50)] + [
        (t, t) for _, t in make_edge_case_texts()
    ]
    pairs += [(None, ""), ("one", "two"), (text, f"Home | Shop | Help\n{text}")]
    settings = spotsigs.SpotSettings(spot_distance=distance, chain_length=length)
    sigs_df = table(spark, pairs, "a string, b string").select(
        *[spotsigs.signatures(col(name), settings).alias(name) for name in "ab"]
    )
    same_fingerprint = spotsigs.fingerprint(sigs_df.a) == spotsigs.fingerprint(
        sigs_df.b
    )
    actual = sigs_df.select(
        F.size("a"), spotsigs.jaccard_similarity(sigs_df.a, sigs_df.b), same_fingerprint
    ).collect()
    expected = [
        [signatures(doc_text, distance, length) for doc_text in pair] for pair in pairs
    ]
    assert actual == [(len(a), len(a & b) / len(a | b), a == b) for a, b in expected]


def test_spans_without_anchor_words_contribute_signatures(spark):
    rng = random.Random(22)
    # Synthetic texts with no anchor words, plus a synthetic notice that yields one chain.
    first, second = (
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(2)
    )
    notice = "the sample notice grants everyone free use"
    pairs = [
        (first, apply_random_edits(rng, first, 1)),
        (f"{notice} {first}", f"{notice} {second}"),
        (f"{first} {notice}", f"{second} {notice}"),
    ]
    sig_cols = [spotsigs.signatures(col(name)) for name in "ab"]
    actual = (
        table(spark, pairs, "a string, b string")
        .select(spotsigs.jaccard_similarity(*sig_cols))
        .collect()
    )
    edited_score, *unrelated_scores = (similarity for (similarity,) in actual)
    assert edited_score > 0.8 and max(unrelated_scores) < 0.05
    assert [edited_score, *unrelated_scores] == [
        jaccard(*map(signatures, pair)) for pair in pairs
    ]


def test_class_ids_match_brute_force(spark, no_broadcasts):
    rng = random.Random(10)
    texts = [prose(rng, size) for size in (40, 90, 150, 400)]
    while len(texts) < 250:
        base_text = rng.choice(texts)
        texts.append(
            f"{apply_random_edits(rng, base_text, rng.randint(0, 6))} {prose(rng, rng.randint(1, 20))}"
        )
    rows = [*enumerate(texts), *make_edge_case_texts()]
    ids = [doc_id for doc_id, _ in rows]
    signature_sets, shingle_sets = (
        [extract(text) for _, text in rows] for extract in (signatures, shingles)
    )
    matched_df = spotsigs.match_documents(documents(spark, rows))
    signature_matched_df = spotsigs.match_signatures(
        matched_df.select("doc_id", "signatures").checkpoint()
    )
    for actual_df, expected in [
        (
            matched_df,
            component_ids_by_brute_force(ids, signature_sets, or_sets=shingle_sets),
        ),
        (signature_matched_df, component_ids_by_brute_force(ids, signature_sets)),
    ]:
        assignments = actual_df.select("doc_id", "class_id").collect()
        assert Counter(map(tuple, assignments)) == Counter(zip(ids, expected))


def test_near_duplicates_share_a_class_and_partial_duplicates_do_not(spark):
    rng = random.Random(21)
    # Synthetic texts and near-duplicates, edited as much as an 80% shingle similarity allows.
    texts = [prose(rng, size) for size in (50, 100, 200, 400, 750) * 30]
    near_duplicates = [
        apply_random_edits(rng, text, (len(text.split()) - 4) // 45) for text in texts
    ]
    assert all(
        jaccard(shingles(a), shingles(b)) >= 0.8 for a, b in zip(texts, near_duplicates)
    )
    assert (
        sum(
            jaccard(signatures(a), signatures(b)) < 0.8
            for a, b in zip(texts, near_duplicates)
        )
        > 30
    )
    partial_duplicate = f"{texts[-1]} {prose(rng, 500)}"
    assert (
        jaccard(signatures(partial_duplicate), signatures(texts[-1]))
        > spotsigs.CANDIDATE_PERCENT / 100
    )
    matched_df = spotsigs.match_documents(
        documents(spark, enumerate([*texts, *near_duplicates, partial_duplicate]))
    )
    actual = [row.class_id for row in matched_df.orderBy("doc_id").collect()]
    assert actual == [*range(len(texts))] * 2 + [2 * len(texts)]
