"""Tests that pairwise jobs avoid generating unnecessary candidate pairs for hot keys."""

import random
from datetime import date
from itertools import combinations
from math import comb

import pyarrow as pa
import pytest

from filingworks.analytics.identity import find_similar_owners
from filingworks.analytics.patterns import find_co_trading_owners
from tests.compare import get_peak_metric

# An all-pairs comparison of this many rows would produce five billion pairs, so the tests would not finish.
N_HOT_KEY_ROWS = 100_000


def test_days_shared_by_all_owners_generate_no_pairs(spark):
    days_expr = "CASE WHEN id < 2 THEN array(1, 2, 3) WHEN id = 2 THEN array(1, 2, 4) ELSE array(1, 2) END"
    owner_days = spark.range(N_HOT_KEY_ROWS).selectExpr(
        "string(id) AS rptownercik", f"explode({days_expr}) AS day"
    )
    trades = owner_days.selectExpr(
        "*",
        "'I' AS issuercik",
        "'S' AS trans_code",
        "make_date(2025, 1, day) AS trans_date",
    )
    assert find_co_trading_owners(trades).select(
        "owner_a", "owner_b", "n_shared", "overlap"
    ).collect() == [("0", "1", 3, 1.0)]


def test_similar_owners_avoids_all_pairs_comparison_for_hot_issuer(spark):
    name_expr = "CASE id WHEN 0 THEN '𝒳AVIER' WHEN 1 THEN 'XAVIER' WHEN 2 THEN 'XAVIER' ELSE repeat(string(id), 2) END"
    owners = spark.range(N_HOT_KEY_ROWS).selectExpr(
        "string(id) AS rptownercik", f"{name_expr} AS name", "'I' AS issuercik"
    )
    pairs = find_similar_owners(owners.drop("issuercik"), owners.drop("name"))
    assert sorted(pairs.collect()) == [
        ("0", "1", 1, 1),
        ("0", "2", 1, 1),
        ("1", "2", 0, 1),
    ]


def test_multiple_hot_days_do_not_cause_join_explosion(spark):
    """Each owner trades on a unique combination of 3 out of 86 days, so it matches only its own duplicate."""
    day_combinations = pa.table(
        list(zip(*combinations(range(86), 3))) + [range(comb(86, 3))],
        names=["a", "b", "c", "id"],
    )
    owners = spark.createDataFrame(day_combinations).selectExpr(
        "*", "explode(IF(id % 50000 = 0, array('', '+'), array(''))) AS copy"
    )
    owner_days = owners.selectExpr(
        "concat(id, copy) AS rptownercik", "explode(array(a, b, c)) AS day"
    )
    trades = owner_days.selectExpr(
        "*",
        "'I' AS issuercik",
        "'S' AS trans_code",
        "date_from_unix_date(day) AS trans_date",
    )
    pairs = find_co_trading_owners(trades).select("owner_a", "owner_b", "n_shared")
    assert sorted(pairs.collect()) == [
        (cik, f"{cik}+", 3) for cik in ("0", "100000", "50000")
    ]
    assert get_peak_metric(pairs, "numOutputRows") <= trades.count()


@pytest.mark.parametrize("min_shared", [2, 4])
def test_splitting_hot_keys_preserves_all_pairs(spark, min_shared):
    rng = random.Random(min_shared)
    days_by_owner = {
        f"{i:03}": set(rng.sample(range(14), rng.choice([2, 4, 4, 5, 7])))
        for i in range(400)
    }
    rows = [
        (cik, "I", "P", date(2025, 1, 1 + day))
        for cik, days in days_by_owner.items()
        for day in days
    ]
    trades = spark.createDataFrame(
        rows, "rptownercik string, issuercik string, trans_code string, trans_date date"
    )
    actual = find_co_trading_owners(trades, min_shared).selectExpr(
        "owner_a", "owner_b", "n_shared", "day(first_date)", "day(last_date)"
    )
    overlaps = (
        (a, b, days_by_owner[a] & days_by_owner[b])
        for a, b in combinations(days_by_owner, 2)
    )
    assert sorted(actual.collect()) == [
        (a, b, len(shared), 1 + min(shared), 1 + max(shared))
        for a, b, shared in overlaps
        if len(shared) >= min_shared
    ]


def test_long_name_is_not_replicated_per_blocking_key(spark):
    name = "".join(random.Random(0).choices("ABCDEFGH", k=16_000))
    rows = [
        ("1", name, "I"),
        ("2", name[:9000] + name[9001:], "I"),
        ("3", name[2:], "I"),
    ]
    owners = spark.createDataFrame(
        rows, "rptownercik string, name string, issuercik string"
    )
    pairs = find_similar_owners(owners.drop("issuercik"), owners.drop("name"))
    assert pairs.collect() == [("1", "2", 1, 1)]
    assert get_peak_metric(pairs, "shuffleBytesWritten") < 10 << 20
