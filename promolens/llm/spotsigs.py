"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), with built-in functions only.

Articles and auxiliary verbs abound in running prose and are rare in menus and advertisements. Each
such *anchor*, with the chain of content words that follows it, is a *signature*, and the set of a
text's signatures is its fingerprint. Likeness is the Jaccard similarity of two sets.

A long stretch that no such chain covers, as in a list or another language, gets anchors chosen by
hash. They follow each other within the span of a chain, so that all of it bears on the fingerprint.

Signatures are sparse and each spans many words, so a few edits can take a near copy's likeness far
below the share of word shingles that it keeps. Matching therefore also takes weakly alike texts as
*candidates*, and links those whose shingles, compared exactly, prove them near copies.

Case and punctuation are ignored. A text without a complete chain after a listed anchor also has a
signature made of all its words; so has a null or empty text. Equal texts thus always have equal
fingerprints and likeness 1.
Repeated rows fall in one class like any copies, and a null id counts as the greatest.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_prepend,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from promolens.functions.expressions import aliased_columns
from promolens.functions.skew import salted_left_join
from promolens.llm.components import connected_components, summarize_components
from promolens.llm.joins import salted_merge_join
from promolens.llm.set_index import (
    MIN_PERCENT,
    validate_percent,
    compare,
    candidate_pair_condition,
    prefix_postings,
    with_leaders,
)
from promolens.llm.text import (
    WORD,
    bind,
    content_hash,
    doc_id,
    document_struct,
    text_or_empty,
)
from promolens.llm.workspace import Workspace, store

# Articles and auxiliary verbs of English, German, French and Spanish, a line each.
ANCHORS = """
    a an the is are was were be been has have had can will
    der die das ein eine ist sind hat wird
    le la les un une est sont
    el los las una es son
""".split()

# Further function words of these languages, which chains step over as they do anchors.
STOP_WORDS = """
    and as at but by for from in it not of on or that this to with
    auf dem den des für im mit nicht sich und von zu
    au dans de du en et pas pour que qui sur
    al con del no para por se y
""".split()

# A text is a candidate if this share of its signatures occurs in other fingerprints.
CANDIDATE_PERCENT = 44

# One or two edits can break most of so few signatures, so such a text is always a candidate.
_FEW_SIGNATURES = 16

_SHINGLE_WORDS = 5
_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSettings:
    """A chain is ``chain_length`` content words, taking every ``spot_distance``-th of them.

    A stretch without chains is long once it has twice as many content words as a chain spans.
    """

    anchors: Sequence[str] = tuple(ANCHORS)
    skipped_words: Sequence[str] = tuple(STOP_WORDS)
    spot_distance: int = 2
    chain_length: int = 3

    def __post_init__(self):
        if min(self.spot_distance, self.chain_length, len(self.anchors)) < 1:
            raise ValueError(
                "Signatures need an anchor, and a positive distance and length."
            )


def signatures(text: Column, settings: SpotSettings = SpotSettings()) -> Column:
    """The distinct signatures of a whole text, as a sorted array of 64-bit hashes."""
    common = [*settings.anchors, *settings.skipped_words]
    steps = [
        settings.spot_distance * link - 1
        for link in range(1, settings.chain_length + 1)
    ]
    span = settings.spot_distance * settings.chain_length

    def of_words(words: Column) -> Column:
        marks = transform(
            words, lambda word, at: when(word.isin(common), -1 - at).otherwise(at)
        )
        return bind(marks, lambda bound: of_marks(words, bound))

    def of_marks(words: Column, marks: Column) -> Column:
        """``marks`` holds each word's place, mirrored below zero for common words."""
        # A common word's place, less the common words before it, is its next content word's rank.
        spots = transform(
            F.filter(marks, lambda mark: mark < 0),
            lambda mark, rank: struct(
                words[-1 - mark].alias("word"), (-1 - mark - rank).alias("next")
            ),
        )
        content = F.filter(marks, lambda mark: mark >= 0)
        return bind(content, lambda bound: chains(words, spots, bound))

    def chains(words: Column, spots: Column, content: Column) -> Column:
        def is_anchor(spot: Column) -> Column:
            complete = spot["next"] + steps[-1] < size(content)
            return spot["word"].isin(*settings.anchors) & complete

        def signature(anchor: Column, following: Column) -> Column:
            return xxhash64(
                anchor, *[words[content[following + step]] for step in steps]
            )

        def of_stretch(start: Column, stop: Column) -> Column:
            """Every content word starts a chain; of any ``span`` in a row, the least hash stays."""
            hashes = transform(
                sequence(start, stop - span - 1),
                lambda at: signature(words[content[at]], at + 1),
            )
            chosen = bind(hashes, lambda bound: _window_minima(bound, span))
            return when(stop - start >= 2 * span, chosen).otherwise(array())

        def of_anchors(anchors: Column) -> Column:
            listed = transform(
                anchors, lambda spot: signature(spot["word"], spot["next"])
            )
            starts = array_prepend(
                transform(anchors, lambda spot: spot["next"] + span), 0
            )
            stops = array_append(anchors["next"], size(content))
            return concat(
                when(size(anchors) > 0, listed).otherwise(array(xxhash64(words))),
                flatten(zip_with(starts, stops, of_stretch)),
            )

        return bind(F.filter(spots, is_anchor), of_anchors)

    all_words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
    return sort_array(array_distinct(bind(all_words, of_words)))


def _window_minima(values: Column, width: int) -> Column:
    firsts = sequence(lit(1), size(values) - width + 1)
    return transform(firsts, lambda first: array_min(F.slice(values, first, width)))


def fingerprint(signature_set: Column) -> Column:
    """A set of signatures as text: their hexadecimal forms, joined by spaces."""
    return array_join(transform(signature_set, lambda signature: F.hex(signature)), " ")


def jaccard_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two sets of signatures."""
    return bind(
        size(array_intersect(first, second)),
        lambda common: common / (size(first) + size(second) - common),
    )


def match_documents(
    docs: DataFrame, percent: int = MIN_PERCENT, settings: SpotSettings = SpotSettings()
) -> DataFrame:
    """Per row: ``doc_id``, its ``signatures``, and its class as in :func:`match_signatures`."""
    text = col("text")
    signed = docs.select(
        doc_id(), signatures(text, settings).alias("signatures"), text_key()
    )
    return match_signatures(store(signed), percent, docs).drop("text_key")


def text_key() -> Column:
    """The column by which :func:`match_signatures` finds a row's text again."""
    return content_hash(text_or_empty()).alias("text_key")


def match_signatures(
    signed: DataFrame, percent: int = MIN_PERCENT, docs: DataFrame | None = None
) -> DataFrame:
    """Add ``class_id``, the class's least id, and ``n_members`` to stored ``doc_id, signatures``.

    A class is all that is connected by a likeness of ``percent`` or more. No such link is missed.

    Given the ``docs``, and their :func:`text_key` in ``signed``, candidates also link if they share
    ``percent`` of their five-word shingles. No such pair is missed whose likeness reaches
    ``CANDIDATE_PERCENT``, or in which both texts have few signatures.
    """
    validate_percent(percent)
    keyed = signed.select(
        document_struct(),
        doc_id(),
        "signatures",
        _set_key(col("signatures")).alias("key"),
    )
    with Workspace(signed.sparkSession, "spotsigs") as work:
        sets = _distinct_sets(keyed, percent, work)
        linkable = sets.filter("items IS NOT NULL")
        if docs is None:
            links = _find_edges(linkable, percent, work)
        else:
            shingled = work.store(_shingled_candidates(signed, docs, sets, work))
            links = _find_signature_and_shingle_edges(linkable, shingled, percent, work)
        groups = store(
            summarize_components(sets, connected_components(links, work), work)
        )
    return salted_merge_join(
        keyed, groups, "key", salt_by="doc_id", counts=groups
    ).selectExpr(
        "document.*",
        "coalesce(component_id, doc_id) AS class_id",
        "coalesce(n_members, 1) AS n_members",
    )


def _set_key(signature_set: Column) -> Column:
    return content_hash(signature_set.cast("string"))


def _shingles(text: Column) -> Column:
    """The hashes of a text's distinct shingles, with words as in :mod:`~promolens.llm.shingles`."""

    def of_words(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts, lambda at: xxhash64(F.slice(words, at, _SHINGLE_WORDS))
        )

    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return array_distinct(bind(regexp_extract_all(lowered, lit(WORD), 0), of_words))


def _distinct_sets(keyed: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """A ``node`` per signature set, with its ``size`` and ``n_shared``, those in other sets too.

    A set that shares less than ``percent`` cannot reach that likeness, and needs no ``items``.
    """
    with Workspace(keyed.sparkSession, "signature-sets") as counting:
        sets = counting.store(
            keyed.groupBy("key")
            .agg(
                *aliased_columns(
                    items="first(signatures)", first_id="min(doc_id)", count="count(*)"
                )
            )
            .withColumn("node", monotonically_increasing_id())
        )
        own = counting.store(
            sets.selectExpr("node", "explode(items) AS item")
            .groupBy("item")
            .agg(*aliased_columns(holders="count(*)", node="min(node)"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(*aliased_columns(n_own="count(*)"))
        )
        return work.store(
            sets.join(own.hint("merge"), "node", "left")
            .withColumn("size", size("items").cast("long"))
            .withColumn("n_shared", expr("size - coalesce(n_own, 0)"))
            .withColumn(
                "items", expr(f"if(100 * n_shared >= {percent} * size, items, NULL)")
            )
        )


def _shingled_candidates(
    signed: DataFrame, docs: DataFrame, sets: DataFrame, work: Workspace
) -> DataFrame:
    """Per distinct candidate text: a negative ``node``, its shingles ``items``, and ``owner``."""
    keys = work.store(
        signed.groupBy("text_key", _set_key(col("signatures")).alias("key")).count()
    )
    candidates = sets.filter(
        f"size <= {_FEW_SIGNATURES} OR 100 * n_shared >= {CANDIDATE_PERCENT} * size"
    ).selectExpr("key", "node AS owner")
    wanted = work.store(
        salted_merge_join(keys, candidates, "key", salt_by="text_key")
        .filter("owner IS NOT NULL")
        .select("text_key", "owner")
    )
    texts = docs.select(doc_id(), text_key(), text_or_empty().alias("text"))
    return (
        salted_merge_join(texts, wanted, "text_key", salt_by="doc_id", counts=keys)
        .filter("owner IS NOT NULL")
        .dropDuplicates(["text_key"])
        .select("owner", _shingles(col("text")).alias("items"))
        .withColumn("node", -1 - monotonically_increasing_id())
    )


def _find_signature_and_shingle_edges(
    sets: DataFrame, shingled: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """Match signatures and shingles in one index; a link of shingle sets joins their owners."""
    both = sets.select("node", "items").union(shingled.select("node", "items"))
    links = work.store(_find_edges(both, percent, work))
    for end, far_end in (("other", "node"), ("node", "other")):
        owners = shingled.selectExpr(f"node AS {end}", "owner")
        links = salted_merge_join(links, owners, end, salt_by=far_end).selectExpr(
            f"coalesce(owner, {end}) AS {end}", far_end
        )
    return links


def _find_edges(sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Compare each index list with its leader, then only pairs that this has left unconnected."""
    postings = with_leaders(
        _partition_by_length(prefix_postings(sets, percent, work), percent), work
    )
    to_leaders = postings.selectExpr("node", "leader.node AS other").filter(
        "node != other"
    )
    first_links = compare(to_leaders.distinct(), sets, percent).filter("linked")
    roots = connected_components(first_links, work)

    rooted = postings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    remaining = work.store(_unconnected_pairs(work.store(rooted), percent, work))
    links = compare(remaining, sets, percent).filter("linked").select("node", "other")
    return links.union(roots)


def _partition_by_length(postings: DataFrame, percent: int) -> DataFrame:
    """Split each index list by set length.

    The partitions are just wide enough that linked sets lie in the same or in neighbouring ones,
    so a set is listed in its own partition and as a ``visitor`` in the one below.
    """
    partition = f"floor(ln(size) / {math.log(100.5 / percent)}D)"
    return postings.selectExpr(
        "*", "explode(array(false, true)) AS visitor"
    ).withColumn("item", expr(f"xxhash64(item, {partition} - int(visitor))"))


def _unconnected_pairs(postings: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The pairs that survive pruning, of a set outside a list's largest class and any other."""
    classes = postings.groupBy("item", "root").count()
    largest = classes.groupBy("item").agg(
        *aliased_columns(largest="max(struct(count, root)).root")
    )
    postings = work.store(salted_left_join(postings, largest, "item", salt_by="node"))
    outsiders = postings.filter("root != largest").selectExpr(
        "item",
        "node AS other",
        *[f"{name} AS other_{name}" for name in ("root", "rest", "size", "visitor")],
    )
    return (
        salted_left_join(postings, outsiders, "item", salt_by="node")
        .filter(
            "(root = largest OR root < other_root) AND NOT (visitor AND other_visitor)"
        )
        .filter(candidate_pair_condition(percent))
        .select("node", "other")
        .distinct()
    )
