"""Test the outputs that the case review and price panel jobs persist in addition to the rows they return."""

import pytest

from filingworks.analytics.cases import review_cases, run_review
from filingworks.analytics.panel import PricePanel, daily_price_panel
from filingworks.analytics.prices import price_history_load
from filingworks.plans.ledger import ledger_from
from filingworks.sources.tables import RawTables
from tests.compare import assert_matches_spec, query_spec_records
from tests.test_reports import read_csv_rows


def test_review_persists_evidence_and_exports_cases_in_order(
    spark, sample_dir, tmp_path
):
    review = run_review(
        ledger_from(spark, sample_dir),
        RawTables(spark, sample_dir).prices,
        str(tmp_path),
    )
    evidence = review.evidence.read()
    assert_matches_spec(
        evidence.drop("finding", "filing_date"), sample_dir, "case_evidence"
    )
    weekdays = {
        row["accession_number"]: row["weekdays_taken"]
        for row in query_spec_records(sample_dir, "late_filings")
    }
    assert all(
        row.finding == weekdays[row.accession_number]
        for row in evidence.where("screen = 'late'").collect()
    )

    exported_cases = [
        (int(row["CASE_NO"]), row["LEAD_ACCESSION"])
        for row in read_csv_rows(tmp_path / "cases")
    ]
    assert exported_cases == sorted(
        review.cases.select("case_no", "lead_accession").collect()
    )
    assert (
        min(tmp_path.glob("cases/part-*.csv"))
        .read_text()
        .splitlines()[1]
        .startswith('"1","')
    )
    with pytest.raises(FileExistsError):
        review_cases(spark, sample_dir, location=str(tmp_path))


@pytest.mark.parametrize(
    ("threshold", "interval"), [(-1, 7), (51, 7), (10, 0), (10, 15)]
)
def test_review_rejects_invalid_parameters_before_writing(
    spark, sample_dir, tmp_path, threshold, interval
):
    with pytest.raises(ValueError, match="must be"):
        review_cases(spark, sample_dir, threshold, interval, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_panel_persists_calendar_and_rebuilds_from_stored_prices(
    spark, sample_dir, tmp_path
):
    panel_path = f"{tmp_path}/panel"
    prices_path = f"{tmp_path}/prices"
    for ticker in ("ZYVQRA", None):
        price_history_load(spark, sample_dir, prices_path, ticker)
        panel_df = daily_price_panel(spark, "unused", panel_path, prices_path)
    assert_matches_spec(panel_df, sample_dir, "daily_price_panel")
    assert (
        assert_matches_spec(
            PricePanel.at(spark, panel_path).calendar.read(),
            sample_dir,
            "trading_calendar",
        )
        > 500
    )
