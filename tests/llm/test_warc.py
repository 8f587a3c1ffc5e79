import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from promolens.llm.warc import read_archives, resolve_revisits, write_archives
from promolens.llm.warc_records import pack_record, read_records
from tests.llm.corpora import PAGES_SCHEMA, table, with_conflicting_columns

# Synthetic pages; one URL and one payload deliberately mimic WARC headers.
ROWS = [
    (1, "http://a.example/1", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "http://a.example/é\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n日本"),
    (3, "", None),
    (4, "http://a.example/4", ""),
    (0, "http://a.example/0", "long " * 600_000),
    (-1, "http://a.example/-1", "long " * 600_000),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip(spark, folder, **options):
    write_archives(
        with_conflicting_columns(table(spark, ROWS, PAGES_SCHEMA)),
        str(folder),
        **options,
    )
    return read_archives(spark, str(folder))


def test_deduplicates_payloads_under_max_page_id(spark, tmp_path, no_broadcasts):
    records = round_trip(spark, tmp_path)
    actual = records.collect()
    refers_to = [7, None, 7, 7, None, 4, None, None, 0]
    assert Counter(row[:5] for row in actual) == Counter(
        (
            n,
            len((html or "").encode()),
            digest(html),
            "response" if ref_id is None else "revisit",
            ref_id,
        )
        for (n, _, html), ref_id in zip(ROWS, refers_to)
    )
    assert len({row.record_id for row in actual}) == len(ROWS)
    restored = resolve_revisits(records).select("page_id", "html").collect()
    assert Counter(map(tuple, restored)) == Counter(
        (n, html or "") for n, _, html in ROWS
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert content.count(b"<p>same</p>") == 1


def test_small_payloads_are_never_revisits(spark, tmp_path):
    actual = round_trip(spark, tmp_path, min_revisit_bytes=12).collect()
    assert [row.page_id for row in actual if row.record_type == "revisit"] == [-1]
    assert len({row.record_id for row in actual}) == len(ROWS)


def test_truncated_record_raises_error():
    record = gzip.decompress(pack_record({"WARC-Type": "resource"}, b"payload", 1))
    with pytest.raises(ValueError, match="cut short"):
        list(read_records(io.BytesIO(gzip.compress(record[:-6]))))
