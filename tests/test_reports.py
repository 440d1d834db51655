"""Test reports on a small archive against hand-calculated results, through the library and the CLI."""

import csv
from pathlib import Path

import pytest

from filingworks.cli import main, run_command
from tests.builders import (
    build_complete_archive,
    build_archive_members,
    owner,
    submission,
    trade,
    zip_bytes,
)

TRADES = [
    trade(
        "A", "100", "10", "05-JAN-2025", nonderiv_trans_sk="101", security_title_fn="F1"
    ),
    trade("B", "50", "40", "03-FEB-2025", nonderiv_trans_sk="201"),
    trade("B", "200", "5", "04-FEB-2025", nonderiv_trans_sk="202"),
    trade("B", "1000", "30", "05-FEB-2025", nonderiv_trans_sk="203"),
    trade(
        "C",
        "1000000",
        "12.5",
        "15-OCT-2024",
        nonderiv_trans_sk="301",
        security_title="Series A Preferred",
    ),
    trade("D", "500", "", "10-MAR-2025", nonderiv_trans_sk="401"),
    trade("D", "500", "0", "10-MAR-2025", nonderiv_trans_sk="402"),
    trade(
        "E",
        "3",
        "0.1",
        "31-MAR-2025",
        nonderiv_trans_sk="501",
        security_title="Class A Common Stock",
    ),
    trade("G", "", "9", "11-MAR-2025", nonderiv_trans_sk="701"),
]
SUBMISSIONS = [
    submission("A", issuername="Old Name Inc"),
    submission("B", issuername="O'Dell, Inc."),
    submission("C", issuername='"Cee" Corp'),
    submission("D"),
    submission("E"),
    submission("A", issuername="New Name Inc"),
]
OWNERS = [
    owner("A"),
    owner("B", "Zeta"),
    owner("B", "Alpha"),
    owner("C"),
    owner("D"),
    owner("E"),
]
NEXT_QUARTER_ARCHIVE = build_complete_archive(
    trade("B", "9999", nonderiv_trans_sk="204"),
    trade("H", "200", nonderiv_trans_sk="801"),
)


@pytest.fixture
def folder(tmp_path):
    members = build_archive_members(TRADES, SUBMISSIONS, OWNERS)
    members["NONDERIV_TRANS.tsv"] += "F\t601\tCommon Stock\n"
    path = tmp_path / "down loads"
    path.mkdir()
    (path / "2025q1_form345.zip").write_bytes(zip_bytes(members))
    (path / "2025q2_form345.zip").write_bytes(NEXT_QUARTER_ARCHIVE)
    (path / "notes.txt").write_text("not an archive")
    return str(path)


def read_csv_rows(location):
    rows = []
    for part_file in sorted(Path(location).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_csv_keys(location):
    return [int(row["NONDERIV_TRANS_SK"]) for row in read_csv_rows(location)]


def test_report_defaults_to_latest_quarter_and_persists_no_table(
    spark, folder, tmp_path, caplog
):
    (Path(folder) / "again").mkdir()
    (Path(folder) / "again" / "2025q2_form345.zip").touch()
    run_command(spark, ["report", "--archives", folder, "--csv", f"{tmp_path}/csv"])
    assert read_csv_keys(tmp_path / "csv") == [204, 801]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["csv", "down loads"]
    (message,) = caplog.messages
    assert message.endswith("again/2025q2_form345.zip): not_zip")


def test_legacy_report_rejects_entire_archive_with_orphan_record(
    spark, folder, tmp_path, caplog
):
    (Path(folder) / "2025q1_form345.zip").write_bytes(
        zip_bytes(build_archive_members(TRADES, SUBMISSIONS, OWNERS[:-1]))
    )
    run_command(
        spark,
        [
            "legacy-report",
            "--archives",
            folder,
            "--csv",
            f"{tmp_path}/csv",
            "--table",
            f"{tmp_path}/t",
        ],
    )
    assert read_csv_keys(tmp_path / "csv") == [204, 801]
    (message,) = caplog.messages
    assert "not loaded: 2025q1_form345.zip" in message and "no_owner" in message


def test_staging_deduplicates_archives_for_downstream_jobs(spark, folder, tmp_path):
    (Path(folder) / "again").mkdir()
    (Path(folder) / "again" / "2025q2_form345.zip").write_bytes(NEXT_QUARTER_ARCHIVE)
    run_command(spark, ["stage", "--archives", folder, "--data", f"{tmp_path}/raw"])
    options = [
        "--set",
        "keep=all",
        "--set",
        'title_prefixes=["Common"]',
        "--out",
        f"{tmp_path}/out",
    ]
    run_command(spark, ["run", "ranked_report", "--data", f"{tmp_path}/raw", *options])
    report = spark.read.parquet(f"{tmp_path}/out").orderBy("report_pos")
    assert [row.nonderiv_trans_sk for row in report.collect()] == [
        203,
        201,
        801,
        101,
        202,
    ]


def test_cli_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert "late_filings                  Check every Form 4" in capsys.readouterr().out
