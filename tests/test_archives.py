"""Tests for zip archive scans and loads, checked against a brute-force reference implementation."""

import random
import zipfile
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from operator import itemgetter

import pyarrow.dataset as ds
import pytest

from filingworks.plans import archive_scans, listings, staging
from filingworks.schemas import REPORT_FIELDS
from filingworks.streaming.ingest import incremental_ingest
from tests import brute_force
from tests.brute_force import (
    MEMBERS,
    OWNERS,
    SUBMISSIONS,
    TRANSACTIONS,
    get_largest_trade_per_filing,
    add_report_positions,
    select_columns,
)
from tests.builders import (
    RandomFilingGenerator,
    build_archive_row,
    build_complete_archive,
    build_member_tsv,
    build_archive_members,
    owner,
    submission,
    trade,
    write_tables,
    zip_bytes,
)
from tests.compare import assert_same_rows, records, read_table_records


def build_messy_archive(seed, n_filings, line_ending):
    """Build an archive with reordered, duplicate and missing columns, ragged and blank lines, and non-newline separators."""
    rng, members = random.Random(seed), {}
    for member, rows in zip(
        MEMBERS, RandomFilingGenerator(seed).filings(n_filings).values()
    ):
        fields = [
            name
            for name in brute_force.FIELDS_BY_MEMBER[member]
            if name not in ("trans_form_type", "file_number")
        ]
        fields += ["extra_date", "note_fn", "other"]
        rng.shuffle(fields)
        rows = [row | {"other": "a\x0cb c\x85d\x1c"} for row in rows]
        header, *lines = build_member_tsv(rows, fields).split("\n")[:-1]
        lines = [
            rng.choice([line] * 12 + ["", line + "\tmore\t", line.rpartition("\t")[0]])
            for line in lines
        ]
        header = header.replace(
            "OTHER", brute_force.FIELDS_BY_MEMBER[member][-2].upper()
        )
        members[member] = line_ending.join([header, *lines]) + rng.choice(
            ["", line_ending]
        )
    return zip_bytes(members | {"NOTES.txt": b"\xff"})


def build_corrupt_archives():
    """Return synthetic corrupt archives, grouped by expected validation status."""
    members = build_archive_members(
        [trade("broken")], [submission("broken")], [owner("broken", "MARKER")]
    )
    non_utf8_members = members | {
        TRANSACTIONS: members[TRANSACTIONS].encode() + b"caf\xe9\n"
    }
    stored_zip = zip_bytes(non_utf8_members, zipfile.ZIP_STORED)
    deflated_zip = zip_bytes(members)
    return {
        "not_zip": [b"", b"<html>Too many requests</html>", deflated_zip[:-30]],
        "missing_member": [
            zip_bytes({name.lower(): text for name, text in members.items()})
        ],
        "damaged_member": [
            stored_zip.replace(b"MARKER", b"MARKED"),
            deflated_zip[:60] + b"\xff" * 20 + deflated_zip[80:],
        ],
        "bad_encoding": [stored_zip],
    }


def write_malformed_tables(directory):
    duplicate_archive = build_messy_archive(1, 60, "\n")
    contents = [
        ("2025q2", duplicate_archive),
        ("2025q2", build_messy_archive(2, 400, "\r\n")),
        ("2024q4", build_messy_archive(3, 60, "\r")),
        ("2025q2", duplicate_archive),
        (
            "2025q2",
            build_complete_archive(
                trade("A"),
                trade("B", "7"),
                trade("B", "200", "5"),
                trade("C", "1e200", "1e200"),
            ),
        ),
        (
            "2024q4",
            build_complete_archive(trade("C"), trade("A", "1"), trade("D", price="")),
        ),
        ("2024q4", build_complete_archive(trade("E"), trade("F", "N/A"))),
        (
            "2023q1",
            zip_bytes(
                {TRANSACTIONS: "", SUBMISSIONS: "\n\n", OWNERS: "ACCESSION_NUMBER"}
            ),
        ),
        ("_odd @ name/+%41:é", build_complete_archive(trade("G"))),
        ("", build_complete_archive(trade("H"))),
        *(
            ("2025q2", content)
            for group in build_corrupt_archives().values()
            for content in group
        ),
        ("2025q3", b""),
    ]
    archives = [
        build_archive_row(100 - n, content, quarter, landed_day=n % 4)
        for n, (quarter, content) in enumerate(contents)
    ]
    links = [
        "2025q4_form345.zip",
        "2024q4_form345.zip",
        "2025q2_form345.zip",
        "readme.pdf",
    ]
    pages = [
        {
            "page_id": n,
            "url": "u",
            "html": f"<td><a href=/f/{link}>",
            "fetched_at": datetime(2025, 7, day, tzinfo=UTC),
        }
        for n, (link, day) in enumerate(zip(links, [1, 2, 2, 3]))
    ]
    return write_tables(directory, archives=archives, pages=pages)


@pytest.fixture(scope="module", params=["sample", "hostile"])
def data_dir(request, sample_dir, tmp_path_factory):
    return (
        sample_dir
        if request.param == "sample"
        else write_malformed_tables(tmp_path_factory.mktemp("hostile"))
    )


@pytest.fixture(scope="module")
def archives(data_dir):
    return [
        brute_force.InMemoryArchive(row)
        for row in read_table_records(data_dir, "quarter_archives")
    ]


def iter_archive_lines(archives):
    for archive in archives:
        for member in MEMBERS:
            for line_no, text in archive.lines(member):
                line_key = {
                    "archive_id": archive.row["archive_id"],
                    "member_name": member,
                    "line_no": line_no,
                }
                yield archive, line_key, text, archive.header(member), text.split("\t")


def matched_trades(archives):
    return [trade for archive in archives for trade in archive.matched_trades()]


def test_corrupt_archives_have_expected_status():
    for status, contents in build_corrupt_archives().items():
        assert {
            brute_force.InMemoryArchive(build_archive_row(1, content)).status
            for content in contents
        } == {status}


def test_archive_validation(spark, data_dir, archives):
    expected, first_id_by_content = [], {}
    for archive in sorted(archives, key=lambda archive: archive.row["archive_id"]):
        content = archive.row["zip_bytes"]
        validation = {
            "status": archive.status,
            "n_bytes": len(content),
            "copy_of": first_id_by_content.get(content),
        }
        expected.append(
            select_columns(archive.row, ["archive_id", "file_name"]) | validation
        )
        first_id_by_content.setdefault(content, archive.row["archive_id"])
    assert_same_rows(
        records(archive_scans.archive_validation(spark, data_dir)), expected
    )


def test_zip_member_scan(spark, data_dir, archives):
    expected = [
        archive.origin | line_key | {"line_text": text}
        for archive, line_key, text, _, _ in iter_archive_lines(archives)
    ]
    assert_same_rows(records(archive_scans.zip_member_scan(spark, data_dir)), expected)


def test_tsv_records(spark, data_dir, archives):
    expected = [
        line_key | {"place": position, "column_name": name, "field_text": field}
        for _, line_key, _, header, fields in iter_archive_lines(archives)
        for position, (name, field) in enumerate(zip(header, fields), start=1)
        if field and len(fields) >= len(header)
    ]
    assert_same_rows(records(archive_scans.tsv_records(spark, data_dir)), expected)


def test_header_drift(spark, data_dir, archives):
    n_valid_by_quarter = Counter(
        archive.row["src_quarter"] for archive in archives if archive.status == "sound"
    )
    occurrences_by_column = defaultdict(list)
    for archive in archives:
        for member in MEMBERS:
            for position, name in enumerate(archive.header(member), start=1):
                occurrences_by_column[archive.row["src_quarter"], member, name].append(
                    (archive.row["archive_id"], position)
                )
    expected = []
    for (quarter, member, name), occurrences in occurrences_by_column.items():
        archive_ids, positions = zip(*occurrences)
        expected.append(
            {"src_quarter": quarter, "member_name": member, "column_name": name}
            | {
                "n_with": len(set(archive_ids)),
                "n_without": n_valid_by_quarter[quarter] - len(set(archive_ids)),
            }
            | {
                "min_place": min(positions),
                "max_place": max(positions),
                "is_footnote": "_FN" in name,
            }
            | {
                "is_date": ("DATE" in name or name == "PERIOD_OF_REPORT")
                and "_FN" not in name
            }
        )
    assert_same_rows(records(archive_scans.header_drift(spark, data_dir)), expected)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (archive_scans.transactions_scan, lambda archive: archive.trades()),
        (archive_scans.submissions_scan, lambda archive: archive.records(SUBMISSIONS)),
        (archive_scans.owners_scan, lambda archive: archive.records(OWNERS)),
    ],
    ids=["transactions", "submissions", "owners"],
)
def test_typed_scans(spark, data_dir, archives, job, expected):
    assert_same_rows(
        records(job(spark, data_dir)),
        [row for archive in archives for row in expected(archive)],
        0,
    )


def test_archive_staging(spark, data_dir, archives):
    candidate_archives, lines = defaultdict(list), []
    for archive in archives:
        complete_filings = {
            trade["accession_number"] for trade in archive.matched_trades()
        }
        for member, table in zip(
            MEMBERS, ("nonderiv_trans", "submissions", "reporting_owners")
        ):
            fields = ds.dataset(f"{data_dir}/{table}.parquet").schema.names[2:]
            for line_no, raw_record in archive.raw_records(member).items():
                if accession := raw_record.get("ACCESSION_NUMBER"):
                    text = "\t".join(
                        raw_record.get(name.upper(), "") for name in fields
                    )
                    lines.append(
                        (
                            table,
                            archive.row["src_quarter"],
                            accession,
                            archive.row["archive_id"],
                            line_no,
                            text,
                        )
                    )
                    candidate_archives[archive.row["src_quarter"], accession].append(
                        (accession not in complete_filings, archive.row["archive_id"])
                    )
    columns = [
        "table_name",
        "src_quarter",
        "accession_number",
        "archive_id",
        "line_no",
        "field_text",
    ]
    actual = sorted(
        records(staging.archive_staging(spark, data_dir)),
        key=itemgetter(*columns[:3], "src_pos"),
    )
    assert list(map(itemgetter(*columns), actual)) == sorted(
        line for line in lines if line[3] == min(candidate_archives[line[1:3]])[1]
    )
    assert len({(row["table_name"], row["src_pos"]) for row in actual}) == len(actual)


def test_archive_ledger_includes_all_trades_of_backfilled_filings(
    spark, data_dir, archives
):
    trades = matched_trades(archives)
    get_source_key = itemgetter("accession_number", "archive_id")
    source_keys = set(
        map(
            get_source_key,
            get_largest_trade_per_filing(trades, ["src_quarter", "archive_id"]),
        )
    )
    expected = [
        select_columns(trade, REPORT_FIELDS)
        for trade in trades
        if get_source_key(trade) in source_keys
    ]
    actual = records(staging.archive_ledger(spark, data_dir))
    assert len({row["src_pos"] for row in actual}) == len(actual)
    assert_same_rows([select_columns(row, REPORT_FIELDS) for row in actual], expected)


def test_incremental_ingest(spark, data_dir, archives):
    largest_trades = get_largest_trade_per_filing(
        matched_trades(archives), ["landed_at", "archive_id"]
    )
    expected = [
        select_columns(row, ["archive_id", "src_quarter", "landed_at", *REPORT_FIELDS])
        for row in largest_trades
    ]
    assert_same_rows(records(incremental_ingest(spark, data_dir)), expected)


def test_archives_to_fetch(spark, data_dir, archives):
    fetch_times = defaultdict(list)
    valid_flags = defaultdict(list)
    for page in brute_force.find_archive_announcements(
        read_table_records(data_dir, "listing_pages")
    ):
        fetch_times[page["file_name"]].append(page["fetched_at"])
    for archive in archives:
        valid_flags[archive.row["file_name"]].append(archive.status == "sound")
    expected = [
        {
            "file_name": name,
            "n_pages": len(fetch_times[name]),
            "first_announced": min(fetch_times[name], default=None),
        }
        | {
            "n_sound": valid_flags[name].count(True),
            "n_unsound": valid_flags[name].count(False),
        }
        | {
            "next_step": (
                "fetch"
                if not valid_flags[name]
                else "skip" if all(valid_flags[name]) else "refetch"
            )
        }
        for name in fetch_times.keys() | valid_flags.keys()
    ]
    assert_same_rows(records(listings.archives_to_fetch(spark, data_dir)), expected)
