import gzip
import random
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from filingworks.llm.revisits import canonical_url, resolve_revisits
from filingworks.llm.warc import parse_warc, read_warc
from tests.compare import assert_same_rows, records

# All crawl records in this file are synthetic test data.
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def record(warc_type, record_id, url, day, status, headers, body=b"", extra=""):
    block = "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body
    date_header = (
        ""
        if day is None
        else f"WARC-Date: {START_TIME + timedelta(day):%Y-%m-%dT%H:%M:%SZ}\r\n"
    )
    warc_header = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n{date_header}{extra}"
    return (
        f"{warc_header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def response(record_id, url, day, *headers, status=200, body=None, extra=""):
    return record(
        "response",
        record_id,
        url,
        day,
        status,
        headers,
        record_id.encode() if body is None else body,
        extra,
    )


def revisit(record_id, url, day, *headers, profile="server-not-modified"):
    return record(
        "revisit",
        record_id,
        url,
        day,
        304,
        headers,
        extra=f"WARC-Profile: {REVISIT_PROFILE_PREFIX}{profile}\r\n",
    )


def parse_warc_contents(spark, contents):
    rows = [(f"{i:03}", content) for i, content in enumerate(contents)]
    return parse_warc(spark.createDataFrame(rows, "path string, content binary"))


def test_reads_plain_and_gzipped_files(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 400_000
    warc_records = [
        response("a", "<http://x.test/>", 1, "Long: one", "\ttwo", body=body),
        revisit("b", "http://x.test/", 2),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(warc_records))
    (tmp_path / "2.warc.gz").write_bytes(b"".join(map(gzip.compress, warc_records)))
    (tmp_path / "notes.txt").write_text("not an archive")
    rows = sorted(
        records(read_warc(spark, str(tmp_path))),
        key=lambda row: (row["path"], row["record_no"]),
    )
    assert [(row["record_id"], row["http_status"], row["payload"]) for row in rows] == [
        ("a", 200, body),
        ("b", 304, b""),
    ] * 2
    assert rows[0]["http_headers"] == [{"name": "Long", "value": "one two"}]
    assert (rows[0]["target_uri"], rows[0]["warc_date"]) == (
        "http://x.test/",
        START_TIME + timedelta(1),
    )


def test_per_record_read_matches_whole_file_read(spark, tmp_path):
    warc_records = [response(str(day), "http://x.test/", day) for day in range(5)]
    (nested_dir := tmp_path / "crawl 1%" / "segment").mkdir(parents=True)
    (nested_dir / "sound.warc.gz").write_bytes(
        b"".join(map(gzip.compress, warc_records))
    )
    (nested_dir / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, warc_records))[:-30]
    )
    (nested_dir / "empty.warc").touch()
    (nested_dir / ".hidden.warc").write_bytes(warc_records[0])
    (plain_path := nested_dir.parent / "plain.warc").write_bytes(
        b"junk\n" + warc_records[0]
    )
    per_record_rows = records(read_warc(spark, str(nested_dir.parent)))
    assert_same_rows(
        per_record_rows,
        records(read_warc(spark, str(nested_dir.parent), whole_files=True)),
    )
    assert {row["error"] for row in per_record_rows} == {
        None,
        "bad_gzip",
        "not_a_record",
    }
    assert read_warc(spark, str(plain_path)).count() == 2


def test_reads_entire_file_larger_than_2_gib(spark, tmp_path):
    # Use a sparse file so the gap takes no disk space.
    with (tmp_path / "large.warc").open("wb") as file:
        file.write(response("first", "http://x.test/", 1))
        file.seek(1 << 31)
        file.write(b"\n" + response("last", "http://x.test/", 2))
    rows = records(read_warc(spark, str(tmp_path)))
    assert [row["record_id"] or row["error"] for row in rows] == [
        "first",
        "not_a_record",
        "last",
    ]


def test_reports_corrupt_records_and_continues_parsing(spark):
    valid_record = response("a", "http://x.test/", 1)
    contents = [
        None,
        b"",
        b"junk\nmore\n" + valid_record,
        valid_record[:-6],
        valid_record.replace(b"Content-Length", b"X") + valid_record,
        gzip.compress(valid_record)[:20],
    ]
    rows = sorted(
        records(parse_warc_contents(spark, contents)),
        key=lambda row: (row["path"], row["record_no"]),
    )
    assert [row["error"] for row in rows] == [
        "not_a_record",
        None,
        "cut_off",
        "no_length",
        None,
        "bad_gzip",
    ]


@pytest.mark.parametrize("size", [300, 150_000])
def test_flags_corrupt_gzip_member_without_losing_other_records(spark, size):
    body = random.Random(0).randbytes(size)
    first, middle, last = (
        gzip.compress(response(record_id, "http://x.test/", 1, body=body))
        for record_id in "abc"
    )
    # Deliberately flip one bit in the member's magic number, checksum or data.
    offsets = [
        0,
        len(middle) - 6,
        *range(len(middle) // 2, len(middle) - 20, size // 30),
    ]
    files = [
        first
        + middle[:offset]
        + bytes([middle[offset] ^ 16])
        + middle[offset + 1 :]
        + last
        for offset in offsets
    ]
    rows = sorted(
        records(parse_warc_contents(spark, files)),
        key=lambda row: (row["path"], row["record_no"]),
    )
    assert [row["record_id"] or row["error"] for row in rows] == [
        "a",
        "bad_gzip",
        "c",
    ] * len(files)
    assert {row["payload"] for row in rows} == {body, None}


@pytest.mark.parametrize("packing", ["plain", "by record", "as a whole"])
def test_flags_wrong_content_length_without_losing_other_records(spark, packing):
    first, *others = (
        response(record_id, "http://x.test/", 1, body=record_id.encode() * 50)
        for record_id in "abcde"
    )
    length = int(re.search(rb"Length: (\d+)", first)[1])
    files = []
    # Deliberately give the first record an incorrect Content-Length.
    for delta in (*range(-20, 0), *range(1, 20), 300, 10**9):
        warc_records = [
            first.replace(b"Length: %d" % length, b"Length: %d" % (length + delta)),
            *others,
        ]
        content = b"".join(
            map(gzip.compress, warc_records) if packing == "by record" else warc_records
        )
        files.append(gzip.compress(content) if packing == "as a whole" else content)
    rows = sorted(
        records(parse_warc_contents(spark, files)),
        key=lambda row: (row["path"], row["record_no"]),
    )
    expected_valid = [(record_id, record_id.encode() * 50) for record_id in "bcde"]
    assert [
        (row["record_id"], None if row["error"] else row["payload"]) for row in rows
    ] == [("a", None), *expected_valid] * 41
    assert {row["error"] for row in rows} <= {None, "wrong_length", "cut_off"}


def test_corrupt_first_byte_affects_only_first_record(spark):
    noise = random.Random(0).randbytes(300_000)
    bodies = {"a": gzip.compress(b"a compressed page") + noise, "b": b"b", "c": b"c"}
    warc_records = [
        response(record_id, "http://x.test/", 1, body=body)
        for record_id, body in bodies.items()
    ]
    # Deliberately corrupt the first byte.
    files = [
        b"?" + b"".join(parts)[1:]
        for parts in (warc_records, map(gzip.compress, warc_records))
    ]
    rows = sorted(
        records(parse_warc_contents(spark, files)),
        key=lambda row: (row["path"], row["record_no"]),
    )
    assert [row["error"] or row["record_id"] for row in rows] == [
        "not_a_record",
        "b",
        "c",
        "bad_gzip",
        "b",
        "c",
    ]


def test_reads_single_member_gzip_with_trailing_padding(spark):
    content = b"".join(
        response(record_id, "http://x.test/", 1, body=b"page " * 600_000)
        for record_id in "abc"
    )
    rows = records(
        parse_warc_contents(spark, [gzip.compress(content) + bytes(9)]).selectExpr(
            "record_id", "length(payload) AS size"
        )
    )
    assert rows == [{"record_id": record_id, "size": 3_000_000} for record_id in "abc"]


def test_canonical_urls(spark):
    cases = {
        "HTTP://user@X.Test.:80?b=2&utm_source=z&a=1#top": "http://x.test/?a=1&b=2",
        "https://x.test:443/A/b/": "https://x.test/A/b/",
        "https://x.test:80/?gclid=1": "https://x.test:80/",
        "x.test/page": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_revisits_match_known_examples(spark):
    url_a, url_b, url_c, url_d = (f"http://{host}.test/" for host in "abcd")
    etag_1 = 'ETag: "1"'
    etag_2 = 'ETag: "2"'
    last_modified = "Last-Modified: Monday"
    warc_records = [
        response(
            "a1",
            url_a,
            1,
            etag_1,
            last_modified,
            "Content-Length: 2",
            "Vary: x",
            "Vary: y",
            "Set-Cookie: old",
        ),
        *[response("a5", url_a, 5, etag_2)] * 2,
        response("a6", url_a, 6, etag_1, status=404),
        response("a7", url_a, 7, etag_1, extra="WARC-Truncated: length\r\n"),
        response("b1", url_b, 1, 'ETag: W/"1"'),
        response("c1", url_c, 1, body=b""),
        response("d1", url_d, 1),
        response("d2", url_d, 1),
        revisit(
            "merged",
            "HTTP://A.test:80#x",
            2,
            etag_1,
            "vary: z",
            "Content-Length: 0",
            "Set-Cookie: new",
        ),
        revisit("same instant", url_a, 5, etag_1),
        revisit("stale", url_a, 8, etag_1),
        *[revisit("skips errors", url_a, 8, etag_2)] * 2,
        revisit("weak", url_a, 2, 'ETag: W/"1"'),
        revisit("strong on weak", url_b, 2, etag_1),
        revisit("by date", url_a, 2, last_modified),
        revisit("other date", url_a, 2, "Last-Modified: Friday"),
        revisit("tag outranks date", url_a, 2, etag_2, last_modified),
        revisit("bare", url_a, 2),
        revisit("both bare", url_c, 2),
        revisit("tie", url_d, 2),
        revisit("early", url_a, 1, etag_1),
        revisit("no url", "nowhere", 2),
        revisit("no date", url_a, None),
        revisit("other profile", url_a, 2, profile="identical-payload-digest"),
    ]
    conflicting_columns_df = parse_warc_contents(spark, warc_records).withColumns(
        {"url": F.lit(1), "etag": F.lit(1), "capture": F.lit(1)}
    )
    rows = records(resolve_revisits(conflicting_columns_df))
    assert {
        row["record_id"]: (row["outcome"], row["original_record_id"], row["payload"])
        for row in rows
    } == {
        "merged": ("resolved", "a1", b"a1"),
        "same instant": ("resolved", "a1", b"a1"),
        "stale": ("validator_mismatch", "a5", None),
        "skips errors": ("resolved", "a5", b"a5"),
        "weak": ("resolved", "a1", b"a1"),
        "strong on weak": ("validator_mismatch", "b1", None),
        "by date": ("resolved", "a1", b"a1"),
        "other date": ("validator_mismatch", "a1", None),
        "tag outranks date": ("validator_mismatch", "a1", None),
        "bare": ("no_common_validator", "a1", None),
        "both bare": ("resolved", "c1", b""),
        "tie": ("resolved", "d2", b"d2"),
        "early": ("no_earlier_response", None, None),
        "no url": ("unreadable", None, None),
        "no date": ("unreadable", None, None),
    }
    assert len(rows) == 16
    merged_headers = next(
        row["http_headers"] for row in rows if row["record_id"] == "merged"
    )
    assert [": ".join(field.values()) for field in merged_headers] == [
        last_modified,
        "Content-Length: 2",
        "Set-Cookie: old",
        etag_1,
        "vary: z",
    ]


def test_revisits_match_brute_force_with_skewed_urls(spark, cluster_plans):
    rng = random.Random(0)
    warc_records = []
    latest_by_url = {}
    expected = {}
    header_values = {
        "ETag": ['"1"', 'W/"1"', '"2"'],
        "Last-Modified": ["Mon", "Tue"],
        "Vary": "xy",
        "Set-Cookie": "pq",
    }
    for day in range(2000):
        url = f"http://x.test/{rng.choice('aaabc')}"
        new_headers = {
            name: rng.choice(values)
            for name, values in header_values.items()
            if rng.random() < 0.6
        }
        header_lines = list(map(": ".join, new_headers.items()))
        if rng.random() < 0.03:
            latest_by_url[url] = str(day), new_headers, rng.randbytes(50)
            warc_records.append(
                response(str(day), url, day, *header_lines, body=latest_by_url[url][2])
            )
            continue
        warc_records.append(revisit(str(day), url, day, *header_lines))
        original_id, old_headers, body = latest_by_url.get(url, (None, {}, None))
        validators = [
            validator
            for validator in ("ETag", "Last-Modified")
            if validator in old_headers | new_headers
        ]
        matches = [
            new_headers[name] in (old_headers[name], f"W/{old_headers[name]}")
            for name in validators
            if name in old_headers and name in new_headers
        ]
        if original_id and (matches[0] if matches else not validators):
            expected[str(day)] = (
                original_id,
                "resolved",
                old_headers
                | {
                    name: new_headers[name]
                    for name in new_headers
                    if name != "Set-Cookie"
                },
                body,
            )
        else:
            reason = (
                "no_earlier_response"
                if not original_id
                else "validator_mismatch" if matches else "no_common_validator"
            )
            expected[str(day)] = original_id, reason, {}, None

    def extract_result(row):
        headers = {field["name"]: field["value"] for field in row["http_headers"] or ()}
        return row["original_record_id"], row["outcome"], headers, row["payload"]

    rows = records(
        resolve_revisits(
            parse_warc_contents(spark, rng.sample(warc_records, len(warc_records)))
        )
    )
    assert {row["record_id"]: extract_result(row) for row in rows} == expected
    assert len({outcome for _, outcome, _, _ in expected.values()}) == 4


def test_restores_large_payload_without_truncation(spark):
    body = random.Random(0).randbytes(20 << 20)
    warc_records = [
        response("a", "http://x.test/", 1, body=body),
        revisit("b", "http://x.test/", 2),
    ]
    assert [
        row["payload"] == body
        for row in records(resolve_revisits(parse_warc_contents(spark, warc_records)))
    ] == [True]


def test_null_fields_and_empty_tables(spark):
    assert records(resolve_revisits(parse_warc_contents(spark, []))) == []
    crawl_df = parse_warc_contents(
        spark,
        [
            response("a", "http://x.test/", 1),
            revisit("b", "http://x.test/", 2),
            b"junk",
        ],
    )
    null_fields_df = crawl_df.withColumns(
        {
            name: F.when(F.lit(False), F.col(name))
            for name in ("record_id", "http_headers", "profile")
        }
    )
    assert [
        (row["http_headers"], row["payload"])
        for row in records(resolve_revisits(null_fields_df))
    ] == [([], b"a")]
