"""Test that sketch estimates stay within their stated error bounds, even when the sketches are saturated."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import pytest

from filingworks.analytics import sketches
from tests.builders import owner, trade, write_tables
from tests.compare import records, query_spec_records, read_table_records


@pytest.fixture(scope="module", params=["sample", "crowded"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    rng = random.Random(0)
    filings = (
        [f"{n}-1" for n in range(65_210)]
        + ["giant-1"] * 33_000
        + ["just-in"] * 1000
        + ["out"] * 790
    )
    rng.shuffle(filings)
    transactions = [
        trade(filing, str(rng.gauss(0, 9) ** 3), code=rng.choice(["P", "", None]))
        for filing in filings
    ]
    owners = [
        owner(filing, rng.choice([filing, "", None]), rng.choice(["2024q4", "2025q3"]))
        for filing in filings
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        transactions=transactions,
        owners=[*owners, owner("", None)],
    )


def test_distinct_counts(spark, data_dir):
    owners = read_table_records(data_dir, "reporting_owners")
    actual = {
        (row["from_quarter"], row["to_quarter"]): row
        for row in records(sketches.approx_active_owners(spark, data_dir))
    }
    assert sorted(actual) == list(
        combinations_with_replacement(
            sorted({record["src_quarter"] for record in owners}), 2
        )
    )
    for (from_quarter, to_quarter), row in actual.items():
        in_range = [
            record
            for record in owners
            if from_quarter <= record["src_quarter"] <= to_quarter
        ]
        assert row["approx_owners"] == pytest.approx(
            len({record["rptownercik"] for record in in_range} - {"", None}), 0.02, 1
        )
        assert row["approx_filings"] == pytest.approx(
            len({record["accession_number"] for record in in_range}), 0.02, 1
        )


def test_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for record in sorted(
        query_spec_records(data_dir, "valued_trades"),
        key=lambda record: record["transdollars"],
    ):
        groups[record["src_quarter"], record["trans_code"] or ""].append(
            record["transdollars"]
        )
    actual = records(sketches.approx_dollar_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(groups)
    for row in actual:
        amounts = groups[row["src_quarter"], row["trans_code"]]
        rank = row["pct"] / 100 * len(amounts)
        tolerance = 0.002 * len(amounts) + 1
        assert row["n_trades"] == len(amounts)
        assert bisect_left(amounts, row["approx_dollars"]) <= rank + tolerance
        assert bisect_right(amounts, row["approx_dollars"]) >= rank - tolerance


def test_heavy_filers(spark, data_dir):
    quarter_totals = Counter()
    exact_counts = Counter()
    for record in read_table_records(data_dir, "nonderiv_trans"):
        quarter = record["src_quarter"]
        filing = record["accession_number"]
        quarter_totals[quarter] += 1
        exact_counts.update(
            [(quarter, "filing", filing), (quarter, "agent", filing.partition("-")[0])]
        )
    rows = records(sketches.approx_heavy_filers(spark, data_dir))
    actual = {
        (row["src_quarter"], row["key_kind"], row["key_value"]): row for row in rows
    }
    assert actual.keys() >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * quarter_totals[key[0]]
    }
    for key, row in actual.items():
        assert row["quarter_lines"] == quarter_totals[key[0]]
        assert exact_counts[key] >= 0.008 * quarter_totals[key[0]]
        assert (
            abs(row["approx_lines"] - exact_counts[key])
            <= 0.001 * quarter_totals[key[0]]
        )


def test_rejects_min_share_below_sketch_resolution(spark, sample_dir):
    with pytest.raises(ValueError, match="min_share"):
        sketches.approx_heavy_filers(spark, sample_dir, min_share=0.0001)
