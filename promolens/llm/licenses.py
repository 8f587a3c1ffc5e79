"""License notice detection using patience alignment against templates.

Matching ignores case and punctuation. Each template is aligned with every text window that contains
enough of its words and is at most 1.5 times its length, so scattered words do not match. *Coverage*
is the fraction of the template's words that are aligned. A match must reach ``min_coverage`` and
include all keywords. Overlaps are resolved in favour of the match with the most aligned and fewest
unaligned words.

Each row is scanned in full and independently, without a shuffle. Null or empty text has no matches.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, coalesce, get, lit
from pyspark.sql.pandas.types import from_arrow_schema

from promolens.llm.arrays import slice_batches
from promolens.llm.license_templates import TEMPLATES, Template
from promolens.llm.patience import align
from promolens.llm.text import doc_id, text_or_empty

MIN_COVERAGE = 0.75

_MAX_SPAN_RATIO = 1.5
_WORD = re.compile(r"[^\W_]+")
_ASCII_WORDS = bytes(
    byte if byte < 128 and chr(byte).isalnum() else 32 for byte in range(256)
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


class _Match(NamedTuple):
    cost: int
    first_word: int
    last_word: int
    license: str
    coverage: float


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _ascii_fragments(text: str) -> list[bytes]:
    """Extract lowercase ASCII alphanumeric runs, which is much faster than full tokenization."""
    return text.lower().encode().translate(_ASCII_WORDS).split()


class _CompiledTemplate:
    """A tokenized template with its keywords and match threshold precomputed."""

    def __init__(self, template: Template, min_coverage: float):
        self.license = template.license
        self.words = _tokenize(template.text)
        self.vocabulary = set(self.words)
        self.key_words = set(_tokenize(template.key_words))
        self.key_fragments = set(_ascii_fragments(template.key_words))
        self.needed = max(math.ceil(round(min_coverage * len(self.words), 9)), 1)

    def find(self, words: list[str]) -> Iterator[_Match]:
        """Yield matches from all windows that start with one of the template's words."""
        hits = [pos for pos, word in enumerate(words) if word in self.vocabulary]
        window_size = math.ceil(_MAX_SPAN_RATIO * len(self.words))
        for hit_index, start in enumerate(hits):
            if (
                bisect_left(hits, start + window_size, hit_index) - hit_index
                < self.needed
            ):
                continue
            window = words[start : start + window_size]
            if not self.key_words.issubset(window):
                continue
            positions = [start + pos for pos, _ in align(window, self.words)]
            if len(positions) >= self.needed and self.key_words <= {
                words[i] for i in positions
            }:
                n_unaligned = (
                    positions[-1]
                    + 1
                    - positions[0]
                    + len(self.words)
                    - 2 * len(positions)
                )
                coverage = len(positions) / len(self.words)
                yield _Match(
                    n_unaligned - len(positions),
                    positions[0],
                    positions[-1],
                    self.license,
                    coverage,
                )


class LicenseScanner:
    """Matches one text at a time against a list of templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._patterns = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]
        self._key_fragments = set().union(
            *[pattern.key_fragments for pattern in self._patterns]
        )

    def scan(self, text: str) -> list[dict]:
        """Return the matches in text order, with ``start`` and ``end`` offsets in code points."""
        found_fragments = self._key_fragments.intersection(_ascii_fragments(text))
        candidates = [
            pattern
            for pattern in self._patterns
            if pattern.key_fragments <= found_fragments
        ]
        if not candidates:
            return []
        words = _tokenize(text)
        spans = [word_match.span() for word_match in _WORD.finditer(text)]
        matches, matched_positions = [], set()
        for match in sorted(
            match for pattern in candidates for match in pattern.find(words)
        ):
            if matched_positions.isdisjoint(
                word_range := range(match.first_word, match.last_word + 1)
            ):
                matched_positions.update(word_range)
                offsets = {
                    "start": spans[match.first_word][0],
                    "end": spans[match.last_word][1],
                }
                matches.append(
                    {"license": match.license, "coverage": match.coverage, **offsets}
                )
        return sorted(matches, key=lambda match: match["start"])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` with its ``coverage``, and all ``matches``.

    The best license has the highest coverage, with ties broken by earliest position. If nothing
    matches, ``license`` is null and ``coverage`` is 0.
    """
    scanner = LicenseScanner(templates, min_coverage)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            matches = [scanner.scan(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], matches], schema=_SCAN_SCHEMA)

    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    max_coverage = array_max("matches.coverage")
    best_match = get(
        "matches", (array_position("matches.coverage", max_coverage) - 1).cast("int")
    )
    return texts.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA)).select(
        "doc_id",
        best_match["license"].alias("license"),
        coalesce(max_coverage, lit(0.0)).alias("coverage"),
        "matches",
    )
