"""Test holdout accuracy against simple baselines, absence of data leakage, and degenerate training data."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from filingworks.analytics.prices import read_usable_closes
from filingworks.functions.expressions import with_sql_columns
from filingworks.models import anomalies, imputation, outcomes, segments
from filingworks.plans.ledger import ledger_from
from filingworks.sources.tables import RawTables
from tests.builders import (
    RandomFilingGenerator,
    close,
    owner,
    submission,
    trade,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    records,
    query_spec_records,
    read_table_records,
)


def query_spec_as_pandas(data_dir, name):
    return pd.DataFrame(query_spec_records(data_dir, name))


def compute_roc_auc(labels, scores):
    ranks = scores.rank()[labels]
    n_positive = labels.sum()
    return (ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def assert_beats_owner_rate_baseline(training, scored, label_col):
    owner_rates = (
        training[training.rptownercik > ""].groupby("rptownercik")[label_col].mean()
    )
    baseline = scored.rptownercik.map(owner_rates).fillna(training[label_col].mean())
    assert scored.score.between(0, 1).all()
    assert compute_roc_auc(scored[label_col], scored.score) > compute_roc_auc(
        scored[label_col], baseline
    )
    assert scored.score.mean() == pytest.approx(scored[label_col].mean(), abs=0.05)


def test_price_move_model_beats_owner_rate_baseline(spark, sample_dir):
    occasions = query_spec_as_pandas(sample_dir, "screened_occasions")
    scored = pd.DataFrame(records(outcomes.price_move_model(spark, sample_dir)))
    holdout = occasions[occasions.trans_date >= date(2025, 7, 1)]
    assert_same_rows(
        scored.drop(columns="score").to_dict("records"), holdout.to_dict("records")
    )
    assert_beats_owner_rate_baseline(
        occasions[occasions.trans_date <= date(2025, 6, 22)], scored, "flagged"
    )


def test_future_prices_do_not_leak_into_scores(spark, sample_dir):
    ledger = ledger_from(spark, sample_dir)
    closes = read_usable_closes(spark, sample_dir)
    masked_closes = with_sql_columns(
        closes, close_price="IF(price_date >= DATE'2025-07-01', 1, close_price)"
    )
    actual, expected = (
        outcomes.predict_price_moves(ledger, prices, "2025-07-01").drop("flagged")
        for prices in (masked_closes, closes)
    )
    assert_same_rows(records(actual), records(expected), 1e-6)


def test_late_filing_model_beats_owner_rate_baseline(spark, sample_dir):
    filings = query_spec_as_pandas(sample_dir, "late_filings")
    is_training = filings.filing_date < date(2025, 7, 1)
    actual = pd.DataFrame(records(outcomes.late_filing_model(spark, sample_dir)))
    scored = filings[~is_training].merge(actual, on=["accession_number", "is_late"])
    assert len(scored) == len(actual) == (~is_training).sum()
    assert_beats_owner_rate_baseline(filings[is_training], scored, "is_late")


def test_late_filing_model_learns_owner_history_without_leaking_filing_dates(
    spark, tmp_path
):
    rng = random.Random(0)
    tables = {"transactions": [], "submissions": [], "owners": []}
    for i in range(600):
        filing = f"F{i}"
        day = date(2024, 6, 1) + timedelta(i)
        cik = rng.choice(["tardy", "prompt", "", None])
        delay = 10 if rng.random() < (0.8 if cik == "tardy" else 0.05) else 1
        tables["transactions"].append(trade(filing, day=str(day)))
        tables["submissions"].append(
            submission(filing, filing_date=str(day + timedelta(delay)))
        )
        tables["owners"].append(owner(filing, cik, rptowner_relationship=None))
    ledger = ledger_from(spark, write_tables(tmp_path, **tables))
    scored = outcomes.predict_late_filings(ledger, "2025-07-01")
    holdout = pd.DataFrame(records(scored))
    assert compute_roc_auc(holdout.is_late, holdout.score) > 0.8

    delayed_df = with_sql_columns(
        ledger,
        filing_date="IF(filing_date >= DATE'2025-07-01', DATE'2030-01-01', filing_date)",
    )
    rescored = outcomes.predict_late_filings(delayed_df, "2025-07-01")
    assert_same_rows(
        records(rescored.drop("is_late")), records(scored.drop("is_late")), 1e-6
    )


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    generator = RandomFilingGenerator(seed=3)
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        **generator.filings(300),
        prices=generator.prices(),
    )


@pytest.mark.parametrize(
    ("job", "sensible"),
    [
        (outcomes.price_move_model, "score > 0 AND score < 1"),
        (outcomes.late_filing_model, "score > 0 AND score < 1"),
        (imputation.trans_code_model, "predicted_code IN ('P', 'S', 'A', 'M')"),
        (imputation.missing_price_model, "estimated_price BETWEEN 0.125 AND 100"),
        (segments.owner_segments, "segment_no BETWEEN 0 AND 4"),
        (
            anomalies.trade_anomaly_scores,
            "anomaly_score BETWEEN 0 AND 100 AND main_reason IS NOT NULL",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "bounds"),
)
def test_model_outputs_are_in_range_on_dirty_data(spark, messy_dir, job, sensible):
    assert job(spark, messy_dir).selectExpr(sensible).distinct().collect() == [(True,)]


@pytest.mark.parametrize(
    ("training", "score"), [([], 0.5), ([True, True], 1.0), ([False], 0.0)]
)
def test_scores_with_empty_or_single_class_training_set(spark, training, score):
    rows = [
        *((n, "O", True, label) for n, label in enumerate(training)),
        (9, "O", False, True),
    ]
    df = spark.createDataFrame(
        rows, "id int, owner string, is_training boolean, outcome boolean"
    )
    assert outcomes.score_outcomes(
        df, ["id"], {"record": ["owner"]}, ["record"]
    ).select("score").collect() == [(score,)]


def test_trans_code_model_beats_direction_and_price_baseline(spark, sample_dir):
    trades = query_spec_as_pandas(sample_dir, "typed_lines")
    trades["cell"] = trades.trans_acquired_disp_cd.astype(str) + (
        trades.trans_pricepershare > 0
    ).astype(str)
    actual = pd.DataFrame(records(imputation.trans_code_model(spark, sample_dir)))
    assert sorted(actual.src_pos) == sorted(
        trades[trades.src_quarter >= "2025q3"].src_pos
    )

    labelled = trades[trades.trans_code.str.fullmatch("[A-Z]", na=False)]
    modes = (
        labelled[labelled.src_quarter < "2025q3"]
        .groupby("cell")
        .trans_code.agg(lambda codes: codes.mode()[0])
    )
    scored = labelled.merge(actual, on=["src_pos", "trans_code"])
    baseline_accuracy = (scored.cell.map(modes) == scored.trans_code).mean()
    assert (scored.predicted_code == scored.trans_code).mean() > baseline_accuracy + 0.1


def test_holdout_codes_do_not_leak_into_predictions(spark, sample_dir):
    trades = RawTables(spark, sample_dir).transactions
    relabelled = with_sql_columns(
        trades, trans_code="IF(src_quarter >= '2025q3', 'Z', trans_code)"
    )
    actual, expected = (
        imputation.predict_codes(df, "2025q3").drop("trans_code")
        for df in (relabelled, trades)
    )
    assert_same_rows(records(actual), records(expected))


@pytest.mark.parametrize(("known_code", "prediction"), [("A", "A"), ("s", None)])
def test_trans_code_model_with_one_or_no_training_rows(
    spark, tmp_path, known_code, prediction
):
    trades = [
        trade("old", code=known_code),
        trade("new", None, "NaN", code=None, quarter="2025q3"),
    ]
    assert imputation.trans_code_model(
        spark, write_tables(tmp_path, transactions=trades)
    ).collect() == [(2, None, prediction)]


def test_missing_price_model_beats_monthly_median_baseline(spark, sample_dir):
    issuers = query_spec_as_pandas(sample_dir, "last_submission")[
        ["src_quarter", "accession_number", "issuercik"]
    ]
    trades = query_spec_as_pandas(sample_dir, "typed_lines").merge(issuers)
    trades = trades[
        trades.trans_code.isin(["P", "S"])
        & trades.trans_date.notna()
        & (trades.issuercik > "")
    ]
    trades = trades.assign(
        month=trades.issuercik + trades.trans_date.astype(str).str[:7]
    )
    has_price = trades.trans_pricepershare > 0
    is_holdout = trades.accession_number.str.endswith("0")
    unpriced_pos = [
        row["src_pos"]
        for row in read_table_records(sample_dir, "nonderiv_trans")
        if not row["trans_pricepershare"]
    ]

    actual = pd.DataFrame(records(imputation.missing_price_model(spark, sample_dir)))
    assert sorted(actual.src_pos) == sorted(
        trades[has_price & is_holdout | trades.src_pos.isin(unpriced_pos)].src_pos
    )
    assert (actual.estimated_price > 0).all()

    medians = (
        trades[has_price & ~is_holdout].groupby("month").trans_pricepershare.median()
    )
    scored = trades[has_price & trades.month.isin(medians.index)].merge(actual)
    errors = [
        (pred / scored.filed_price - 1).abs().median()
        for pred in (scored.estimated_price, scored.month.map(medians))
    ]
    assert errors[0] < errors[1]


def test_price_estimates_interpolate_and_fall_back(spark):
    known = [
        ("A", 1, 10.0),
        ("A", 1, 10.0),
        ("A", 1, 9999.0),
        ("A", 5, 18.0),
        ("A", 5, 22.0),
    ]
    expected = {("A", 1): 10.0, ("A", 2): 12.5, ("A", 9): 20.0, ("unseen", 1): 18.0}
    rows = [
        (issuer, date(2025, 1, day), price)
        for issuer, day, price in [*known, *((*key, None) for key in expected)]
    ]
    estimates = imputation.estimate_prices(
        spark.createDataFrame(
            rows, "issuercik string, trans_date date, known_price double"
        )
    )
    assert {
        (row.issuercik, row.trans_date.day): row.estimated_price
        for row in estimates.collect()
    } == expected


def test_segments_are_compact_and_stable(spark, sample_dir):
    ledger = query_spec_as_pandas(sample_dir, "trade_ledger").query(
        "transdollars > 0 and rptownercik > ''"
    )
    profiles = ledger.groupby("rptownercik", as_index=False).agg(
        n_trades=("src_pos", "size"),
        mean_log_dollars=("transdollars", lambda dollars: np.log(dollars).mean()),
        buy_share=("trans_code", lambda codes: (codes == "P").mean()),
        sale_share=("trans_code", lambda codes: (codes == "S").mean()),
    )
    actual = pd.DataFrame(records(segments.owner_segments(spark, sample_dir)))
    assert_same_rows(
        actual.drop(columns="segment_no").to_dict("records"),
        profiles.to_dict("records"),
    )

    features = np.column_stack(
        [
            np.log(actual.n_trades),
            actual.mean_log_dollars,
            actual.buy_share,
            actual.sale_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(actual.segment_no)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [features[actual.segment_no == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == actual.segment_no).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(actual)), actual.segment_no].sum()
        <= 0.5 * (features**2).sum()
    )


def test_identical_owners_share_one_segment(spark):
    schema = "rptownercik string, n_trades bigint, mean_log_dollars double, buy_share double, sale_share double"
    profiles = spark.createDataFrame([(cik, 3, 0.1, 1.0, 0.0) for cik in "abc"], schema)
    assert [row.segment_no for row in segments.segment_owners(profiles).collect()] == [
        0,
        0,
        0,
    ]


def test_injected_anomalies_rank_highest_with_correct_reason(spark, tmp_path):
    normal_trades = [
        trade(f"usual-{n}", str(80 + n), "10.01", "06-JAN-2025") for n in range(60)
    ]
    anomalous_trades = [
        trade("size", "900000", day="06-JAN-2025"),
        trade("price", "1", "1000", day="06-JAN-2025"),
        trade("delay", day="06-JAN-2024"),
        trade("timing", day="06-JAN-2025"),
    ]
    undated_trade = trade("undated", day="?")
    trades = [*normal_trades, *anomalous_trades, undated_trade]
    filings = [row["accession_number"] for row in trades]
    data_dir = write_tables(
        tmp_path,
        transactions=trades,
        submissions=[
            submission(
                filing, issuertradingsymbol="UP" if filing == "timing" else "AAA"
            )
            for filing in filings
        ],
        owners=map(owner, filings),
        prices=[
            close("2025-01-06", 10),
            close("2025-01-08", 10.1),
            close("2025-01-06", 10, "UP"),
            close("2025-01-08", 15, "UP"),
        ],
    )
    ranked = sorted(
        records(anomalies.trade_anomaly_scores(spark, data_dir)),
        key=lambda row: -row["anomaly_score"],
    )
    assert len(ranked) == len(trades)
    assert all(row["main_reason"] == row["accession_number"] for row in ranked[:4])
    assert ranked[3]["anomaly_score"] > 5 * ranked[4]["anomaly_score"]
