"""Small input tables with hand-computed results, covering both sides of every boundary and tie-break."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from filingworks.catalog import get_all_jobs
from tests.builders import close, owner, submission, trade, write_tables
from tests.compare import assert_same_rows, records

EXAMPLES = {}


class Example(NamedTuple):
    tables: dict
    columns: str
    rows: list[tuple]
    where: str = "true"


def example(build):
    """Register an example builder for the job of the same name."""
    EXAMPLES[build.__name__] = build


def day(n):
    """Return the date ``n`` days after 1 January 2025."""
    return date(2025, 1, 1) + timedelta(n)


def line(
    n=0,
    code="P",
    shares=100,
    price=10,
    by="O1",
    at="I1",
    held=None,
    filed=None,
    **fields,
):
    """Return (trade fields, owner, issuer, extra submission fields) for a filing with one trade on day ``n``."""
    fields |= {} if held is None else {"shrs_ownd_folwng_trans": str(held)}
    return (
        {
            "day": str(day(n)),
            "code": code,
            "shares": str(shares),
            "price": str(price),
            **fields,
        },
        by,
        at,
        filed or {},
    )


def filings(*lines, **extra_tables):
    """Build raw tables from ``line`` tuples, with positions and accession numbers starting at 1."""
    numbered = [(f"F{number:03}", *spec) for number, spec in enumerate(lines, start=1)]
    return {
        "transactions": [trade(filing, **fields) for filing, fields, *_ in numbered],
        "submissions": [
            submission(filing, issuer, **fields)
            for filing, _, _, issuer, fields in numbered
        ],
        "owners": [owner(filing, owner_cik) for filing, _, owner_cik, *_ in numbered],
        **extra_tables,
    }


def build_complete_tables(*transactions, but=()):
    """Build raw tables from transactions, adding a submission and owner per filing. Filings in ``but`` get no owner."""
    keys = dict.fromkeys(
        (row["accession_number"], row["src_quarter"]) for row in transactions
    )
    return {
        "transactions": transactions,
        "submissions": [
            submission(filing, quarter=quarter) for filing, quarter in keys
        ],
        "owners": [
            owner(filing, quarter=quarter)
            for filing, quarter in keys
            if filing not in but
        ],
    }


@example
def cluster_buying():
    within_window = [
        line(0, by="A"),
        line(5, by="B"),
        line(5, by="B"),
        line(13, by="C"),
        line(14, by="C"),
    ]
    exceeds_window = [
        line(0, by="A", at="I2"),
        line(5, by="B", at="I2"),
        line(14, by="C", at="I2"),
    ]
    tables = filings(*within_window, *exceeds_window, line(13, "S", by="D", at="I2"))
    return Example(
        tables,
        "issuercik trans_date n_buyers n_trades dollars first_date",
        [("I1", day(13), 3, 4, 4000.0, day(0))],
    )


@example
def short_swing_sales():
    sales = [line(n, "S", 5, 12) for n in (-183, -182, 182, 183)]
    tables = filings(
        line(0),
        line(0),
        line(0, price=11),
        *sales,
        line(1, "S", price=10),
        line(0, "S", price=99, by="B"),
    )
    return Example(
        tables,
        "src_pos n_nearby purchase_pos profit_ceiling",
        [(5, 3, 1, 10.0), (6, 3, 1, 10.0)],
    )


@example
def trading_episodes():
    tables = filings(line(0), line(7, shares=300, price=20), line(15), line(11, "S"))
    rows = [
        ("P", day(0), day(7), 2, 17.5),
        ("P", day(15), day(15), 1, 10.0),
        ("S", day(11), day(11), 1, 10.0),
    ]
    return Example(
        tables, "trans_code first_date last_date n_filings average_price", rows
    )


@example
def market_buy_sell_ratio():
    tables = filings(
        line(0, by="A"),
        line(0, by="A", at="I2"),
        line(0, by="B"),
        line(29, "S", by="A"),
        line(-395),
    )
    rows = [
        (date(2024, 1, 1), 1, 0, None),
        *((day(n), 2, 0, None) for n in range(29)),
        (day(29), 2, 1, 2.0),
    ]
    rows += [(day(n), 0, 1, 0.0) for n in range(30, 59)]
    return Example(
        tables,
        "as_of n_buyers n_sellers buy_sell_ratio",
        rows,
        "n_buyers + n_sellers > 0",
    )


@example
def reported_price_check():
    date_cases = [line(n, price=50) for n in (-1, 0, 7, 8)]
    price_cases = [line(1, price=price) for price in (20, 20.5, 5, 4.5)]
    tables = filings(
        *date_cases,
        *price_cases,
        prices=[close(day(0), 10.0), close(day(0), 50.0), close(day(1), 0.0)],
    )
    return Example(
        tables, "src_pos price_ratio", [(2, 5.0), (3, 5.0), (6, 2.05), (8, 0.45)]
    )


@example
def holdings_market_value():
    lines = [
        line(180, held=999),
        line(180, held=100),
        line(181, held=40),
        line(300, held=0),
        line(0, by="B", held=0),
    ]
    tables = filings(
        *lines,
        prices=[
            close("2025-06-23", 2.0),
            close("2025-09-22", 3.0),
            close("2025-10-01", 4.0),
        ],
    )
    rows = [
        (date(2025, 6, 30), 1, 100.0, 1, 200.0),
        (date(2025, 9, 30), 1, 40.0, 0, None),
    ]
    return Example(
        tables, "quarter_end n_accounts shares_held n_priced market_value", rows
    )


@example
def price_fetch_ranges():
    lines = [
        line(0),
        line(9, price=30),
        line(19),
        line(91),
        line(92),
        line(0, filed={"issuertradingsymbol": "NONE"}),
    ]
    rows = [
        (day(0), day(17), 2, 3000.0),
        (day(19), day(27), 1, 1000.0),
        (day(91), day(99), 1, 1000.0),
    ]
    return Example(
        filings(*lines, prices=[close(day(100), 1.0)]),
        "first_day last_day n_trades largest_dollars",
        rows,
    )


@example
def holdings_continuity():
    lines = [
        line(0, held=100),
        line(1, held=201.5),
        line(2, "S", held=99.75),
        line(2, held=201.5),
        line(3, held=300),
    ]
    tables = filings(*lines, line(3, held=5, direct_indirect_ownership="I"))
    return Example(
        tables, "src_pos previous_pos expected_shares", [(3, 2, 101.5), (4, 3, 199.75)]
    )


@example
def unusual_trade_size():
    sizes_by_owner = {
        "four before": [1, 1, 1, 1, 99],
        "five before": [1, 1, 2, 3, 3, 21],
        "just ten times": [1, 1, 2, 3, 3, 20],
        "twenty before": [9, *[9] * 10, *[1] * 10, 51],
    }
    tables = filings(
        *(
            line(shares=size, price=1, by=name)
            for name, sizes in sizes_by_owner.items()
            for size in sizes
        )
    )
    rows = [("five before", 21.0, 5, 2.0), ("twenty before", 51.0, 20, 5.0)]
    return Example(tables, "rptownercik largest_dollars n_history median_dollars", rows)


@example
def amendment_merge():
    def make_form(by, document_type, n):
        return line(
            by=by,
            filed={"document_type": document_type, "filing_date": n and str(day(n))},
        )

    tied_dates = [
        make_form("A", "4", 9),
        make_form("A", "4/A", 5),
        make_form("A", "4/A", 5),
        make_form("A", "4/A", None),
        make_form("A", "5", 1),
    ]
    distinct_dates = [make_form("B", "4/A", 6), make_form("B", "4/A", 5)]
    unmerged = [
        make_form("C", "4", 1),
        make_form("C", "4", 2),
        make_form("", "4", 1),
        make_form("", "4/A", 2),
    ]
    rows = [(3, 3), (5, 0), (6, 1), (8, 0), (9, 0), (10, 0), (11, 0)]
    return Example(
        filings(*tied_dates, *distinct_dates, *unmerged), "src_pos n_replaced", rows
    )


@example
def insert_if_absent():
    boundary_trades = [
        trade(quarter, quarter=quarter)
        for quarter in ("2024q2", "2024q3", "2025q2", "2025q3")
    ]
    stored_wins = [
        trade("A", "999", quarter="2024q1"),
        trade("A", "1"),
        trade("A", "2"),
        trade("A", "2"),
    ]
    earliest_wins = [
        trade("B", "999", quarter="2025q4"),
        trade("B", "1", quarter="2024q1"),
    ]
    rows = [(1, 2), (2, 1), (3, 1), (4, 2), (7, 1), (10, 2)]
    return Example(
        build_complete_tables(*boundary_trades, *stored_wins, *earliest_wins),
        "src_pos load_no",
        rows,
    )


@example
def load_reconciliation():
    invalid_amounts = [trade("A", "", "x"), trade("A", "x", "0"), trade("orphan", "0")]
    valid_amounts = [
        trade("orphan"),
        trade("A", "1"),
        trade("A", "3"),
        trade("A", "-5"),
        trade("A", quarter="2025q2"),
    ]
    columns = "n_lines n_blank n_bad_number n_zero n_orphan n_already_loaded n_discarded n_reported"
    rows = [(7, 1, 1, 1, 1, 0, 2, 1, -40.0, 30.0), (1, 0, 0, 0, 0, 1, 0, 0, 0.0, 0.0)]
    return Example(
        build_complete_tables(*invalid_amounts, *valid_amounts, but=["orphan"]),
        f"{columns} dollars_discarded dollars_reported",
        rows,
    )


@example
def role_code_cube():
    tables = build_complete_tables(trade("A"), trade("A", code=None), trade("B", "1"))
    tables["owners"] = [
        owner("A", rptowner_relationship=" Officer ,Director,Officer"),
        owner("B", rptowner_relationship=","),
    ]
    quarter_rows = [
        *(
            (0, role, code, 1, 1, 1000.0)
            for role in ("Officer", "Director")
            for code in ("P", "")
        ),
        *((1, role, "*", 2, 1, 2000.0) for role in ("Officer", "Director")),
        (0, "", "P", 1, 1, 10.0),
        (1, "", "*", 1, 1, 10.0),
        (2, "*", "P", 2, 2, 1010.0),
        (2, "*", "", 1, 1, 1000.0),
        (3, "*", "*", 3, 2, 2010.0),
    ]
    rows = [
        (quarter, mask + quarter_bit, *rest)
        for quarter, quarter_bit in (("2025q1", 0), ("*", 4))
        for mask, *rest in quarter_rows
    ]
    return Example(
        tables,
        "src_quarter total_mask owner_role trans_code n_trades n_filings dollars",
        rows,
    )


def two_symbol_returns_example():
    """Build closing prices where AAA returns 20% on day 10 and -10% on day 11, while BBB stays flat."""
    return [
        close(day(n), price, symbol)
        for symbol, close_prices in (("AAA", (10, 12, 10.8)), ("BBB", (5, 5, 5)))
        for n, price in zip((8, 10, 11), close_prices)
    ]


@example
def abnormal_return_study():
    tables = filings(
        line(0), line(0), line(-1), line(9, "S"), prices=two_symbol_returns_example()
    )
    rows = [
        ("P", 1, 1, 0.1, 0.1),
        ("P", 2, 1, -0.05, 0.05),
        ("S", 0, 1, 0.1, 0.1),
        ("S", 1, 1, -0.05, 0.05),
    ]
    return Example(
        tables, "trans_code step_no n_events mean_abnormal cumulative_abnormal", rows
    )


@example
def follow_filings_backtest():
    signals = [
        line(code=code, filed={"filing_date": str(day(n))})
        for code, n in (("P", 0), ("P", 9), ("S", -1), ("S", 8))
    ]
    rows = [
        ("P", day(10), 1, 0.2, 0.1, 1.2, 1.2),
        ("P", day(11), 1, -0.1, -0.05, 1.08, 1.2),
        ("S", day(10), 0, 0.0, 0.1, 1.0, 1.0),
        ("S", day(11), 1, -0.1, -0.05, 0.9, 1.0),
    ]
    columns = "trans_code price_date n_held day_return market_return wealth peak_wealth"
    return Example(
        filings(*signals, prices=two_symbol_returns_example()), columns, rows
    )


@example
def republished_filings():
    q1_trades = [trade("A", "1"), trade("A", "1"), trade("A", "x"), trade("B")]
    q2_trades = [
        trade("A", "1.0", day="2025-01-05", quarter="2025q2"),
        trade("A", "", quarter="2025q2"),
    ]
    q4_trades = [
        trade("A", "1", quarter="2025q4", code="p"),
        *[trade("A", "1", quarter="2025q4")] * 2,
    ]
    rows = [("2025q2", "2025q1", 2, 0, 1), ("2025q4", "2025q2", 1, 2, 1)]
    return Example(
        {"transactions": q1_trades + q2_trades + q4_trades},
        "src_quarter previous_quarter n_same n_added n_removed",
        rows,
    )


@example
def issuer_name_history():
    names = [
        (0, "Société"),
        (1, " SOCIÉTÉ "),
        (2, "Passing"),
        (2, "New"),
        (3, " "),
        (4, "société"),
    ]
    submissions = [
        submission(f"F{index}", filing_date=str(day(n)), issuername=name)
        for index, (n, name) in enumerate(names)
    ]
    rows = [
        (1, "SOCIÉTÉ", day(0), day(2)),
        (2, "NEW", day(2), day(4)),
        (3, "SOCIÉTÉ", day(4), None),
    ]
    return Example(
        {"submissions": submissions}, "version_no issuername valid_from valid_to", rows
    )


@example
def board_interlocks():
    relationships = [
        ("X", "A", "Director"),
        ("X", "A", "Director"),
        ("Y", "A", "Officer, Director"),
        ("Z", "A", "director"),
    ]
    relationships += [
        ("X", "B", "Director"),
        ("Y", "B", "Officer"),
        ("Y", "C", "Director"),
        ("Z", "", "Director"),
    ]
    tables = {
        "submissions": [submission(issuer, issuer) for issuer in "XYZ"],
        "owners": [
            owner(issuer, cik, rptowner_relationship=roles)
            for issuer, cik, roles in relationships
        ],
    }
    return Example(tables, "issuer_a issuer_b n_shared overlap", [("X", "Y", 1, 1 / 3)])


@example
def field_profile():
    tables = {
        "transactions": [
            trade("A", shares, day=raw_date)
            for shares, raw_date in (
                ("", None),
                (" ", "31-FEB-2025"),
                ("1,200", "20250105"),
            )
        ]
    }
    rows = [("trans_shares", 3, 1, 2, 5), ("trans_date", 3, 1, 1, 11)]
    return Example(
        tables,
        "column_name n_lines n_blank n_unreadable max_length",
        rows,
        "n_unreadable > 0",
    )


@example
def price_revisions():
    closes_by_day = {
        0: [1.0, 2.0],
        1: [1.0, 2.0, 1.0],
        2: [None, 3.0, 0.0],
        3: [1.0, None],
        4: [1.0],
    }
    tables = {
        "prices": [
            close(day(n), price)
            for n, close_prices in closes_by_day.items()
            for price in close_prices
        ]
    }
    return Example(
        tables,
        "price_date n_downloads stored_close latest_close",
        [(day(0), 2, 1.0, 2.0), (day(2), 3, None, 3.0)],
    )


@example
def symbol_repairs():
    filed_symbols = [
        ("X", "BBB", 2),
        ("X", "AAA", 1),
        ("X", None, 3),
        ("X", " zzz; aaa,bbb", 3),
        ("Y", "NONE", 1),
    ]
    tables = {
        "submissions": [
            submission(
                f"F{index}", issuer, issuertradingsymbol=symbol, filing_date=str(day(n))
            )
            for index, (issuer, symbol, n) in enumerate(filed_symbols)
        ],
        "prices": two_symbol_returns_example(),
    }
    return Example(
        tables,
        "filed_symbol symbol evidence",
        [("", "BBB", "same_issuer"), (" zzz; aaa,bbb", "AAA", "tidied_text")],
    )


@example
def exercise_and_sell():
    partial_sale = [line(0, "M", 100, 2), line(0, "S", 50, 10), line(0, "F", 25, 10)]
    tables = filings(
        *partial_sale,
        line(5, "M", 10, 2),
        line(6, "S"),
        line(9, "M", 10, 2),
        line(9, "S", 99, 3),
    )
    return Example(
        tables,
        "trans_date share_kept realized_gain",
        [(day(0), 0.25, 400.0), (day(5), 1.0, 0.0), (day(9), 0.0, 10.0)],
    )


@example
def stake_reductions():
    half_sold = [line(0, "S", 30, held=70), line(30, "S", 20, held=50)]
    split_across_months = [
        line(30, "S", 30, by="B", held=70),
        line(31, "S", 20, by="B", held=50),
    ]
    tables = filings(
        *half_sold, *split_across_months, line(0, "S", 49, by="C", held=51)
    )
    return Example(
        tables,
        "rptownercik month_start shares_sold share_sold",
        [("O1", day(0), 50.0, 0.5)],
    )


@example
def filing_documents():
    owners = [
        owner("A", "X"),
        owner("A", ""),
        owner("A", None),
        owner("A", "X", rptownername=""),
        owner("C"),
    ]
    tables = {
        "transactions": [
            *[trade("A", "1")] * 1000,
            trade("A", "x"),
            *[trade("B", "2")] * 1000,
        ],
        "submissions": [
            submission("A"),
            submission("A", issuername=None),
            submission("D"),
        ],
        "owners": owners,
    }
    rows = [
        ("A", 1, 2, None, 2, "", 1000, 1, 1000, 10_000.0),
        ("A", 2, 2, None, 2, "", 1, 1001, 1001, 0.0),
        ("B", 1, 1, None, 0, None, 1000, 1002, 2001, 20_000.0),
        ("C", 1, 1, None, 1, "Owner O1", 0, None, None, 0.0),
        ("D", 1, 1, "Issuer I1", 0, None, 0, None, None, 0.0),
    ]
    columns = "accession_number part_no n_parts issuername n_owners last_owner_name n_lines first_pos last_pos dollars"
    return Example(tables, columns, rows)


@example
def load_withdrawal():
    quarters_by_filing = {
        "kept": "24q2 24q3",
        "gone": "24q4",
        "same": "25q1",
        "heir": "24q3 25q2 25q3",
        "late": "25q2",
    }
    tables = build_complete_tables(
        *(
            trade(filing, quarter=f"20{quarter}")
            for filing, quarters in quarters_by_filing.items()
            for quarter in quarters.split()
        )
    )
    added = [
        (1, "kept", 1),
        (2, "gone", 3),
        (2, "same", 4),
        (2, "heir", 5),
        (3, "late", 8),
    ]
    rows = [
        (commit_no, filing, "added", None, position)
        for commit_no, filing, position in added
    ]
    rows += [(4, "gone", "removed", 3, None), (4, "heir", "replaced", 5, 6)]
    return Example(
        tables, "commit_no accession_number change_kind old_pos new_pos", rows
    )


@example
def daily_price_panel():
    # Listed symbols with a valid close: 1 of 3 on day 1, 2 of 3 on day 2, 1 of 2 on day 4, and none on day 5.
    closes_by_symbol = {
        "A": {0: 1, 1: 2, 4: 3, 6: 4},
        "B": {0: 5, 2: 6, 5: 0, 6: 7},
        "C": {0: 8, 2: 9},
        "D": {3: -1},
    }
    prices = [
        close(day(n), float(price), symbol)
        for symbol, closes in closes_by_symbol.items()
        for n, price in closes.items()
    ]
    rows = [
        ("A", 0, 1, 0, 1, 0),
        ("A", 2, 2, 1, 2, 1),
        ("A", 4, 3, 4, 3, 0),
        ("A", 6, 4, 6, 4, 0),
    ]
    rows += [
        ("B", 0, 1, 0, 5, 0),
        ("B", 2, 2, 2, 6, 0),
        ("B", 4, 3, 2, 6, 1),
        ("B", 6, 4, 6, 7, 0),
    ]
    rows += [("C", 0, 1, 0, 8, 0), ("C", 2, 2, 2, 9, 0)]
    return Example(
        {"prices": [*prices, close(day(5), 99.0, "B")]},
        "symbol price_date day_no close_date close_price days_stale",
        [
            (symbol, day(n), day_no, day(close_day), float(price), days_stale)
            for symbol, n, day_no, close_day, price, days_stale in rows
        ],
    )


@example
def review_cases():
    def filing_fields(n, **fields):
        return {
            "filing_date": str(day(n)),
            "period_of_report": str(day(n)),
            "issuertradingsymbol": "",
            **fields,
        }

    before_price_move = line(
        0, by="A", filed=filing_fields(0, issuertradingsymbol="AAA")
    )
    three_screen_hits = [
        before_price_move,
        line(1, "S", 1, 11, by="A", filed=filing_fields(9)),
    ]
    only_late = [
        line(0, shares=shares, by="B", filed=filing_fields(n))
        for shares, n in ((500, 9), (500, 8), (900, 1))
    ]
    size_outlier = [
        line(n, shares=1 if n < 5 else 11, by="C", filed=filing_fields(n))
        for n in range(6)
    ]
    amended = [
        line(0, by="D", filed=filing_fields(9)),
        line(0, by="D", filed=filing_fields(9, document_type="4/A")),
    ]
    unknown_owner = line(0, by="", filed=filing_fields(9))
    prices = [close(day(0), 10.0), close(day(8), 11.1)]
    return Example(
        filings(
            *three_screen_hits,
            *only_late,
            *size_outlier,
            *amended,
            unknown_owner,
            prices=prices,
        ),
        "case_no rptownercik n_filings n_hit n_price_move n_short_swing n_late n_large largest_dollars lead_accession",
        [
            (1, "A", 2, 2, 1, 1, 1, 0, 1000.0, "F001"),
            (2, "B", 3, 2, 0, 0, 2, 0, 5000.0, "F003"),
            (3, "C", 6, 1, 0, 0, 0, 1, 110.0, "F011"),
        ],
    )


def duplicate_amounts_example():
    """Build tables where filing B's first trade, largest trade and trade with the earliest-seen amount all differ."""
    lines = [
        ("A", "100", "10"),
        ("B", "50", "40"),
        ("B", "200", "5"),
        ("B", "1000", "30"),
        ("C", "1", "0"),
    ]
    return build_complete_tables(
        *(trade(*args) for args in lines),
        trade("C", "1"),
        trade("D", "200"),
        trade("A", quarter="2025q2"),
    )


@example
def group_by_amount():
    rows = [
        (1, 1000.0, 2, "1,3"),
        (2, 2000.0, 2, "2,7"),
        (3, 30_000.0, 1, "4"),
        (4, 10.0, 1, "6"),
        (1, 1000.0, 1, "8"),
    ]
    return Example(
        duplicate_amounts_example(), "group_no transdollars n_filings positions", rows
    )


@example
def one_per_filing():
    rows = [("A", 1, 1, 1, 1), ("B", 3, 2, 4, 3), ("C", 1, 6, 6, 6), ("D", 1, 7, 7, 7)]
    return Example(
        duplicate_amounts_example(),
        "accession_number n_trades first_pos largest_pos coded_pos",
        rows,
    )


@example
def load_order():
    return Example(
        duplicate_amounts_example(),
        "report_pos src_pos",
        [(1, 1), (2, 3), (3, 7), (4, 6)],
    )


@example
def quarter_select():
    return Example(duplicate_amounts_example(), "src_quarter src_pos", [("2025q2", 8)])


def partial_join_match_example():
    """Build join inputs: A has duplicate keys, B no owner, C no submission, and D matches only in another quarter."""
    return {
        "transactions": [*map(trade, "ABCD"), trade("D", "0")],
        "submissions": [
            *map(submission, "ABA", ("old", "I1", "new")),
            submission("D", "I", "2024q4"),
        ],
        "owners": [
            *(owner("A", cik) for cik in ("Z", "", "X", "Z", "Y")),
            owner("C"),
            owner("D", "O", "2024q4"),
        ],
    }


@example
def join_submissions():
    return Example(
        partial_join_match_example(),
        "accession_number issuercik",
        [("A", "new"), ("B", "I1")],
    )


@example
def join_owners():
    return Example(
        partial_join_match_example(),
        "accession_number rptownercik",
        [("A", "Y"), ("C", "O1")],
    )


@example
def last_owner():
    rows = [("A", "Y", 3, "Z,X,Y"), ("C", "O1", 1, "O1"), ("D", "O", 1, "O")]
    return Example(
        partial_join_match_example(),
        "accession_number rptownercik n_owners owner_ciks",
        rows,
    )


@example
def orphan_audit():
    rows = [(2, "owner"), (3, "submission"), (4, "owner"), (4, "submission")]
    return Example(partial_join_match_example(), "src_pos missing_side", rows)


@example
def trade_rejects():
    amounts = [
        ("", ""),
        (None, "1"),
        ("x", ""),
        (" ", "1"),
        ("1e200", "1e200"),
        ("0", "NaN"),
        ("-0.0", "1"),
    ]
    reasons = (
        ["blank_shares"] * 2 + ["blank_price"] + ["bad_number"] * 3 + ["zero_value"]
    )
    tables = {"transactions": [trade("A", *pair) for pair in (*amounts, ("-1", "1"))]}
    return Example(tables, "src_pos reason", [*enumerate(reasons, 1)])


@example
def price_window_join():
    prices = [
        close(day(n), price)
        for n, price in ((-1, 1.0), (0, None), (0, 2.0), (8, 3.0), (9, 4.0))
    ]
    tables = filings(
        line(0), line(0, filed={"issuertradingsymbol": "aaa"}), prices=prices
    )
    return Example(
        tables, "src_pos day_offset close_price", [(1, 0, None), (1, 8, 3.0)]
    )


@example
def screen_parameter_sweep():
    prices = [
        close(day(n), price)
        for n, price in ((0, 10.0), (2, 11.0), (3, 12.5), (15, 5.0), (16, 100.0))
    ]
    # Interval in days -> (trades screened, acquisitions flagged at 9%, 10% and 25%, disposals flagged).
    counts = {
        1: (3, (2, 0, 0), 0),
        2: (4, (2, 2, 0), 0),
        13: (4, (3, 3, 0), 0),
        14: (4, (3, 3, 0), 1),
    }
    return Example(
        filings(line(0), line(0), line(0, "S"), line(-3), prices=prices),
        "interval_days threshold_pct n_screened n_flagged_acquired n_flagged_disposed",
        [
            (days, pct, n_screened, n_acquired, n_disposed)
            for days, (n_screened, acquired_counts, n_disposed) in counts.items()
            for pct, n_acquired in zip((9, 10, 25), acquired_counts)
        ],
        "interval_days IN (1, 2, 13, 14) AND threshold_pct IN (9, 10, 25)",
    )


@example
def filing_totals():
    mixed_trades = [
        trade("A"),
        trade("A", "300", "20"),
        trade("A", "-5"),
        trade("A", "7", trans_acquired_disp_cd="a"),
    ]
    return Example(
        build_complete_tables(
            *mixed_trades, trade("B", "50", "4", code="S"), trade("C", "-1", "-1")
        ),
        "accession_number n_trades shares_acquired dollars_acquired price_acquired dollars_disposed price_disposed",
        [
            ("A", 3, 400.0, 7000.0, 17.5, 0.0, None),
            ("B", 1, 0.0, 0.0, None, 200.0, 4.0),
        ],
    )


@example
def issuer_monthly_flow():
    january_trades = [
        line(0, by="A"),
        line(30, by="A"),
        line(30, by="B"),
        line(0, "A"),
        line(0, by=""),
    ]
    return Example(
        filings(*january_trades, line(59, "S"), line(90, "S")),
        "month_start dollars_bought dollars_sold n_buyers n_sellers buy_share_3m",
        [
            (day(0), 3000.0, 0.0, 2, 0, 1.0),
            (day(59), 0.0, 1000.0, 0, 1, 0.75),
            (day(90), 0.0, 1000.0, 0, 1, 0.0),
        ],
    )


@example
def top_owners_per_issuer():
    tables = filings(*(line(by=cik) for cik in "DDCBA"), line(code="S", by="C"))
    rows = [
        ("P", 1, "D", 2, 0.4),
        ("P", 2, "A", 1, 0.2),
        ("P", 3, "B", 1, 0.2),
        ("S", 1, "C", 1, 1.0),
    ]
    return Example(
        tables, "trans_code owner_rank rptownercik n_trades dollar_share", rows
    )


@example
def duplicate_trade_reports():
    other_trades = [
        trade("C", "5"),
        trade("C", "5"),
        trade("D", code="S"),
        trade("E", day="06-JAN-2025"),
    ]
    tables = build_complete_tables(
        trade("B"), trade("B"), trade("A", "1e2"), *other_trades
    )
    return Example(
        tables,
        "n_lines n_filings n_owners kept_accession excess_dollars",
        [(3, 2, 1, "A", 2000.0)],
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job. Jobs run concurrently because query planning dominates on small inputs."""

    def run_job(name, data_dir):
        tables, columns, _, predicate = EXAMPLES[name]()
        return records(
            get_all_jobs()[name](spark, write_tables(data_dir, **tables))
            .where(predicate)
            .select(*columns.split())
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    _, columns, expected_rows, _ = EXAMPLES[name]()
    assert_same_rows(
        results[name].result(),
        [dict(zip(columns.split(), row, strict=True)) for row in expected_rows],
    )
