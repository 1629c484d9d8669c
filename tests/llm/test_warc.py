import base64
import gzip
import hashlib
import io
import itertools
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from dimlake.llm.support.storage import write_files
from dimlake.llm.warc import capture_histories, read_archives, write_archives
from dimlake.llm.warc.index import merge_runs, url_key
from dimlake.llm.warc.records import Visit, read_captures, serialize_record
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.results import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2020, 1, 1, 12, tzinfo=UTC)


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(itertools.chain(*runs))


@pytest.mark.parametrize(
    "url, key",
    [
        (
            "https://WWW.Blog.Example.com:443/A/?y=2&x=1#top",
            "com,example,blog)/a?x=1&y=2",
        ),
        ("http://user@example.com:8080", "com,example:8080)/"),
        ("http://example.com?", "com,example)/"),
        ("Not a URL", "not a url"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_payloads_round_trip_and_records_are_seekable(spark, frame, folder):
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [*EDGE_CASE_TEXTS[1:], fake_boundary, "<p>long</p>" * 10**6]
    pages_df = frame(
        PAGES_SCHEMA,
        [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)],
    )
    assert write_archives(
        with_conflicting_columns(pages_df.repartition(2)), folder
    ).count() == len(htmls)

    captures = read_archives(spark, folder).collect()
    assert sorted(capture.page_id for capture in captures) == list(range(len(htmls)))
    for capture in captures:
        payload = htmls[capture.page_id].encode()
        assert (capture.payload, capture.payload_bytes) == (payload, len(payload))
        assert (
            base64.b32decode(capture.payload_digest) == hashlib.sha1(payload).digest()
        )
        archive_bytes = Path(capture.archive.removeprefix("file:")).read_bytes()
        record = gzip.decompress(
            archive_bytes[capture.offset : capture.offset + capture.length]
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            payload + b"\r\n\r\n"
        )


@pytest.mark.parametrize("least, empty", [(0, ("revisit", 7)), (1, ("response", None))])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, frame, folder, least, empty
):
    pages = [
        *[(2, "a b\r\n", "same")] * 2,
        (3, None, "same"),
        (None, "", "same"),
        (None, "u", "alone"),
        (7, "u", None),
        (8, "u", ""),
    ]
    write_archives(frame(PAGES_SCHEMA, pages), folder, min_revisit_bytes=least)
    columns = ["page_id", "url", "payload_bytes", "record_type", "refers_to"]
    assert_rows(
        capture_histories(read_archives(spark, folder)).select(columns),
        [
            *[(2, "a%20b%0D%0A", 4, "response", None)] * 2,
            (3, None, 4, "revisit", 2),
            (None, None, 4, "revisit", 2),
            (None, "u", 5, "response", None),
            (7, "u", 0, "response", None),
            (8, "u", 0, *empty),
        ],
    )


def test_index_is_globally_sorted_and_splits_skewed_url_across_partitions(
    spark, frame, folder, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    pages = [
        (
            n,
            f"http://{rng.choice(['hot', 'www.hot', n % 40, 'é'])}.example/",
            str(n),
            timestamp,
        )
        for n in range(600)
        for timestamp in [
            rng.choice([None, NOON, NOON - timedelta(days=rng.random() * 30_000)])
        ]
    ]
    write_archives(
        frame(f"{PAGES_SCHEMA}, seen timestamp", pages).repartition(5), folder, "seen"
    )
    captures_df = with_conflicting_columns(read_archives(spark, folder, payloads=False))
    index_df = capture_histories(captures_df, range_captures=50)
    rows = index_df.selectExpr("*", "spark_partition_id() AS task").collect()

    expected = [
        (url_key(url), timestamp or datetime.fromtimestamp(0, UTC))
        for _, url, _, timestamp in pages
    ]
    assert [(row.url_key, row.captured_at.astimezone(UTC)) for row in rows] == sorted(
        expected
    )
    assert [row.position for row in rows] == list(range(600))
    for _, history in itertools.groupby(rows, lambda row: row.url_key):
        capture_numbers = [row.capture_number for row in history]
        assert capture_numbers == list(range(1, len(capture_numbers) + 1))
    assert len({row.task for row in rows if row.url_key == "example,hot)/"}) > 2


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda data: data[:-9], "cut off"),
        (
            lambda data: gzip.compress(gzip.decompress(data).replace(b"abc", b"abd")),
            "digest",
        ),
        (lambda data: data + gzip.compress(b"not a record"), "not one WARC record"),
    ],
)
def test_reading_corrupt_archive_raises(spark, frame, folder, damage, complaint):
    write_archives(frame(PAGES_SCHEMA, [(1, "u", "abc")]), folder)
    [archive] = Path(folder).iterdir()
    archive.write_bytes(damage(archive.read_bytes()))
    with pytest.raises(Exception, match=complaint):
        read_archives(spark, folder).collect()


def read_captures_with_replaced_header(header, replacement):
    """Parse a synthetic WARC record after replacing one of its header lines."""
    record = gzip.decompress(
        serialize_record(Visit(1, 0, "http://example.com/"), b"abc", None)
    )
    lines = [
        replacement if line.startswith(header) else line
        for line in record.split(b"\r\n")
    ]
    return list(read_captures(io.BytesIO(gzip.compress(b"\r\n".join(lines)))))


def test_bracketed_target_uri_has_same_key_as_plain_url():
    [capture] = read_captures_with_replaced_header(
        b"WARC-Target-URI", b"WARC-Target-URI: <http://example.com/a>"
    )
    assert url_key(capture["url"]) == "com,example)/a"


def test_angle_brackets_in_url_are_percent_encoded_on_write():
    [capture] = read_captures(
        io.BytesIO(serialize_record(Visit(1, 0, "<u>"), b"", None))
    )
    assert capture["url"] == "%3Cu%3E"


@pytest.mark.parametrize(
    "header, replacement, complaint",
    [
        (b"WARC-Target-URI", b"Other: 1", "byte 0 names no URL"),
        (b"WARC-Date", b"Other: 1", "byte 0 has no valid date"),
        (b"WARC-Date", b"WARC-Date: yesterday", "byte 0 has no valid date"),
    ],
)
def test_missing_url_or_invalid_date_raises_with_byte_offset(
    header, replacement, complaint
):
    with pytest.raises(ValueError, match=complaint):
        read_captures_with_replaced_header(header, replacement)


def test_failed_task_attempt_leaves_no_visible_file(spark, folder):
    def serialize_and_fail_once(batch):
        yield bytes(len(batch))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    assert (
        write_files(
            spark.range(0, 10, 1, 2), folder, ".bin", serialize_and_fail_once, "id"
        ).count()
        == 10
    )
    assert [file.stat().st_size for file in Path(folder).glob("[!.]*")] == [5, 5]


def test_empty_input_produces_no_captures(spark, frame, folder):
    write_archives(frame(PAGES_SCHEMA, []), folder)
    assert capture_histories(read_archives(spark, folder)).count() == 0
