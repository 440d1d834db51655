"""Test load withdrawal from a report table against an in-memory replay of the remaining loads."""

import pytest

from filingworks.cli import run_command
from filingworks.plans.withdrawals import LoggedReport
from tests.builders import trade, write_tables
from tests.test_worked_examples import build_complete_tables

# Load n covers quarter 2025qn and contains one trade of n shares at $1 for each listed filing.
FILINGS_BY_LOAD = {1: "AB", 2: "BCDE", 3: "ABCF", 4: "BDFG"}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    trades = [
        trade(filing, str(n), "1", quarter=f"2025q{n}")
        for n, filings in FILINGS_BY_LOAD.items()
        for filing in filings
    ]
    return write_tables(
        tmp_path_factory.mktemp("raw"), **build_complete_tables(*trades)
    )


@pytest.fixture
def report(spark, tmp_path):
    return LoggedReport.at(spark, f"{tmp_path}/report")


def assert_matches_loads(report, *load_nos):
    """Assert that the table and a replay of its change log both match the result of applying only these loads."""
    expected = {
        filing: load_no
        for load_no in reversed(load_nos)
        for filing in FILINGS_BY_LOAD[load_no]
    }
    stored_rows = (
        report.table.read()
        .select("accession_number", "load_no", "transdollars")
        .collect()
    )
    assert sorted(stored_rows) == sorted(
        (filing, load_no, load_no) for filing, load_no in expected.items()
    )
    replayed = {}
    for change in sorted(report.changes().collect()):
        assert replayed.pop(change.accession_number, None) == change.old_dollars
        replayed |= (
            {}
            if change.change_kind == "removed"
            else {change.accession_number: change.new_dollars}
        )
    assert replayed == expected


def test_withdraw_handles_null_keys_duplicates_and_empty_load(spark, report):
    def load_rows(load_no, *rows):
        input_df = spark.createDataFrame(
            rows, "accession_number string, src_quarter string, src_pos bigint"
        )
        report.load(
            load_no,
            input_df.unionByName(
                report.table.read().limit(0), allowMissingColumns=True
            ),
        )

    load_rows(
        1,
        (None, "2025q1", 1),
        ("A", None, 2),
        ("B", "2025q1", 3),
        ("B", "2025q1", 3),
        ("C", "2025q1", 4),
    )
    load_rows(2)
    load_rows(
        3, (None, "2025q2", 5), ("A", None, 6), ("A", None, 6), ("C", "2025q1", 4)
    )
    report.withdraw(2)
    report.withdraw(1)
    changes_df = report.changes(after=1).select(
        "commit_no", "accession_number", "change_kind", "old_pos", "new_pos"
    )
    assert changes_df.orderBy("commit_no", "old_pos").collect() == [
        (3, None, "added", None, 5),
        (5, None, "removed", 1, None),
        (5, "A", "replaced", 2, 6),
        (5, "B", "removed", 3, None),
        (5, "B", "removed", 3, None),
    ]
    stored_df = report.table.read().select(
        "src_pos", "accession_number", "src_quarter", "load_no"
    )
    assert sorted(stored_df.collect()) == [
        (4, "C", "2025q1", 3),
        (5, None, "2025q2", 3),
        (6, "A", "", 3),
    ]


def test_cli_loads_withdraws_and_exports_changes(spark, data_dir, report, tmp_path):
    table_args = ["--table", report.table.location]
    for n in "12":
        quarter_args = ["--first-quarter", f"2025Q{n}", "--last-quarter", f"2025Q{n}"]
        run_command(
            spark,
            [
                "load-quarters",
                "--data",
                data_dir,
                *table_args,
                "--load",
                n,
                *quarter_args,
            ],
        )
    run_command(spark, ["withdraw", *table_args, "--load", "1"])
    run_command(
        spark, ["changes", *table_args, "--after", "2", "--out", f"{tmp_path}/out"]
    )
    changes_df = spark.read.parquet(f"{tmp_path}/out").select(
        "commit_no", "accession_number", "change_kind"
    )
    assert sorted(changes_df.collect()) == [(3, "A", "removed"), (3, "B", "replaced")]
