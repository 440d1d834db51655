"""Trading pattern detection: cluster buying, trading episodes, outlier filings and co-trading owners."""

from pyspark.sql import DataFrame, SparkSession

from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.operators.keyed import skew_join, top_k_per_key
from filingworks.operators.ordered import OrderedGroups
from filingworks.operators.pairs import generate_member_pairs, with_jaccard_overlap
from filingworks.operators.runs import with_run_start
from filingworks.plans.ledger import ledger_from, filter_open_market_trades
from filingworks.plans.report import report_rows
from filingworks.scratch import materialize
from filingworks.sources.tables import RawTables

_MOVE_KEY = ("issuercik", "trans_date", "trans_code")
_PAIR_KEY = ("member_a", "member_b")

# Smaller candidate blocks are paired without splitting. This only affects performance, not the result.
_MIN_PAIRS_TO_SPLIT = 100


def find_buying_clusters(
    trades: DataFrame, window_days: int = 14, min_buyers: int = 3
) -> DataFrame:
    """Return purchase days on which at least ``min_buyers`` owners bought the issuer in the last ``window_days``.

    Each owner is counted at their first purchase in the window, i.e. the one whose previous purchase
    precedes the window. The sliding window can then use daily aggregates instead of sets of owners.
    """
    owner_days = (
        trades.where("trans_code = 'P'")
        .groupBy("issuercik", "rptownercik", "trans_date")
        .agg(*aliased_columns(n_trades="count(*)", dollars="sum(transdollars)"))
    )
    previous_date_expr = (
        "lag(trans_date) OVER (PARTITION BY issuercik, rptownercik ORDER BY trans_date)"
    )
    daily_totals = (
        with_sql_columns(
            owner_days,
            counts_from=f"greatest(trans_date, date_add({previous_date_expr}, {window_days:d}))",
        )
        .groupBy("issuercik", "trans_date", "counts_from")
        .agg(
            *aliased_columns(
                n_owners="count(*)", n_trades="sum(n_trades)", dollars="sum(dollars)"
            )
        )
    )
    trailing_window = f"OVER (PARTITION BY issuercik ORDER BY trans_date RANGE {window_days - 1:d} PRECEDING)"
    rolling_totals = with_sql_columns(
        daily_totals,
        owners=f"collect_list(struct(counts_from, n_owners)) {trailing_window}",
        n_trades=f"sum(n_trades) {trailing_window}",
        dollars=f"sum(dollars) {trailing_window}",
        first_date=f"min(trans_date) {trailing_window}",
        repeats_day="trans_date <=> lag(trans_date) OVER (PARTITION BY issuercik ORDER BY trans_date)",
    ).where("NOT repeats_day")
    n_buyers_expr = "aggregate(owners, 0L, (total, o) -> total + IF(o.counts_from <= trans_date, o.n_owners, 0))"
    buyer_counts = rolling_totals.selectExpr(
        "issuercik",
        "trans_date",
        f"{n_buyers_expr} AS n_buyers",
        "n_trades",
        "dollars",
        "first_date",
    )
    return buyer_counts.where(f"n_buyers >= {min_buyers:d}")


def sessionize_trades(trades: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Group trades into episodes by issuer, owner and transaction code, with gaps of at most ``max_gap_days``.

    Each filing is counted on its first trade date in the episode, i.e. the one whose previous date in that
    filing precedes the episode. Sessionization can then run on daily aggregates instead of individual trades.
    """
    partition_cols = ("issuercik", "rptownercik", "trans_code")
    filing_days = trades.groupBy("accession_number", *partition_cols, "trans_date").agg(
        *aliased_columns(
            n_trades="count(*)", dollars="sum(transdollars)", shares="sum(trans_shares)"
        )
    )
    filing_window = "OVER (PARTITION BY xxhash64(accession_number), accession_number, trans_code ORDER BY trans_date)"
    daily_totals = (
        with_sql_columns(filing_days, seen_on=f"lag(trans_date) {filing_window}")
        .groupBy(*partition_cols, "trans_date", "seen_on")
        .agg(
            *aliased_columns(
                n_filings="count(*)",
                n_trades="sum(n_trades)",
                dollars="sum(dollars)",
                shares="sum(shares)",
            )
        )
    )
    return (
        with_run_start(
            daily_totals, partition_cols, "trans_date", max_gap_days, "first_date"
        )
        .groupBy(*partition_cols, "first_date")
        .agg(
            *aliased_columns(
                last_date="max(trans_date)",
                n_trades="sum(n_trades)",
                n_filings="sum(IF(seen_on >= first_date, 0, n_filings))",
                dollars="sum(dollars)",
                average_price="sum(dollars) / sum(shares)",
            )
        )
    )


def find_outlier_filings(
    report: DataFrame, lookback: int = 20, min_history: int = 5, factor: float = 10.0
) -> DataFrame:
    """Return filings larger than ``factor`` times the median size of the owner's previous ``lookback`` filings.

    ``report`` has one row per filing, holding its largest trade. That trade's dollar amount is the filing's size.
    """
    filings = report.where(
        f"transdollars > 0 AND filing_date IS NOT NULL AND {non_blank('rptownercik')}"
    ).selectExpr(
        "accession_number",
        "rptownercik",
        "filing_date",
        "transdollars AS largest_dollars",
    )
    filings_by_owner = OrderedGroups.of(
        filings, ["rptownercik"], ["filing_date", "accession_number"]
    )
    eligible_filings = filings_by_owner.preceding(
        "sizes", "largest_dollars", lookback
    ).rows.where(f"size(sizes) >= {min_history:d}")
    with_median = with_sql_columns(
        with_sql_columns(eligible_filings, sizes="sort_array(sizes)"),
        n_history="bigint(size(sizes))",
        median_dollars="get(sizes, int((size(sizes) - 1) / 2)) / 2 + get(sizes, int(size(sizes) / 2)) / 2",
    )
    return with_median.where(f"largest_dollars > {factor}D * median_dollars").drop(
        "sizes"
    )


def _flag_most_frequent_moves(moves: DataFrame, min_shared: int) -> DataFrame:
    """Return shared moves, flagging each owner's ``min_shared - 1`` most frequent (the suffix) as ``set_aside``.

    Owners with fewer than ``min_shared`` shared moves are dropped. ``n_moves`` counts an owner's
    shared moves, and ``turn`` is a global sort key that orders moves by ascending frequency.
    """
    move_frequencies = (
        moves.groupBy(*_MOVE_KEY)
        .agg(*aliased_columns(crowd="count(*)"))
        .where("crowd > 1")
    )
    shared_moves = with_sql_columns(
        skew_join(moves, move_frequencies, _MOVE_KEY),
        turn=f"struct(crowd, {', '.join(_MOVE_KEY)})",
    )
    eligible_owners = (
        shared_moves.groupBy("owner")
        .agg(*aliased_columns(n_moves="count(*)"))
        .where(f"n_moves >= {min_shared:d}")
    )
    prefix_ends = top_k_per_key(
        shared_moves, ["owner"], ["turn DESC"], min_shared, "place"
    ).where(f"place = {min_shared:d}")
    joined = skew_join(
        shared_moves,
        eligible_owners.join(
            prefix_ends.selectExpr("owner", "turn AS last_open"), "owner"
        ),
        ["owner"],
    )
    return joined.selectExpr(
        "owner", *_MOVE_KEY, "turn", "n_moves", "turn > last_open AS set_aside"
    )


def _split_candidate_blocks(
    block_members: DataFrame, flagged_moves: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Split oversized blocks (keyed by ``meeting``) on their owners' later moves in ``turn`` order, if that yields fewer pairs.

    Returns the IDs of the split blocks and the members of their sub-blocks, or None if no block is oversized.
    """
    block_sizes = block_members.groupBy("meeting").agg(
        *aliased_columns(
            n_pairs="double(count(*)) * (count(*) - 1) / 2", work="sum(n_moves)"
        )
    )
    oversized_blocks = materialize(
        block_sizes.where(f"n_pairs > greatest(work, {_MIN_PAIRS_TO_SPLIT})")
    )
    if oversized_blocks.isEmpty():
        return None
    members_to_split = skew_join(
        block_members, oversized_blocks, ["meeting"]
    ).selectExpr("meeting AS parent", "owner", "turn AS after")
    later_moves = skew_join(flagged_moves, members_to_split, ["owner"]).where(
        "turn > after"
    )
    sub_blocks = materialize(
        later_moves.selectExpr(
            "parent", "xxhash64(parent, turn) AS meeting", "owner", "turn", "n_moves"
        )
    )
    sub_block_sizes = sub_blocks.groupBy("parent", "meeting").count()
    remaining_pair_counts = sub_block_sizes.groupBy("parent").agg(
        *aliased_columns(n_left="sum(count * (count - 1D) / 2)")
    )
    pair_counts = oversized_blocks.withColumnRenamed("meeting", "parent").join(
        remaining_pair_counts, "parent", "left"
    )
    split_block_ids = materialize(
        pair_counts.where("coalesce(n_left, 0) < n_pairs").select("parent")
    )
    return split_block_ids.toDF("meeting"), skew_join(
        sub_blocks, split_block_ids, ["parent"], "left_semi"
    ).drop("parent")


def _candidates(
    flagged_moves: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs, with a row per move counted so far, and ``flagged_moves`` with all other moves ``set_aside``."""
    block_members = flagged_moves.where("NOT set_aside").selectExpr(
        "xxhash64(turn) AS meeting", "owner", "turn", "n_moves"
    )
    refined_blocks = None
    for _ in range(min_shared - 1):
        if not (split_result := _split_candidate_blocks(block_members, flagged_moves)):
            break
        split_block_ids, sub_blocks = split_result
        if refined_blocks is None:
            with_block_id = with_sql_columns(flagged_moves, meeting="xxhash64(turn)")
            with_split_flag = skew_join(
                with_block_id,
                with_sql_columns(split_block_ids, was_split="true"),
                ["meeting"],
                "left",
            )
            flagged_moves = materialize(
                with_sql_columns(
                    with_split_flag, set_aside="set_aside OR was_split IS TRUE"
                ).select(*flagged_moves.columns)
            )
            block_members = refined_blocks = sub_blocks
        else:
            block_members = refined_blocks = skew_join(
                refined_blocks, split_block_ids, ["meeting"], "left_anti"
            ).unionByName(sub_blocks)
    pairs = generate_member_pairs(
        flagged_moves.where("NOT set_aside"), _MOVE_KEY, "owner"
    ).select(*_PAIR_KEY, "trans_date")
    if refined_blocks is not None:
        pairs = pairs.unionByName(
            generate_member_pairs(refined_blocks, ["meeting"], "owner").select(
                *_PAIR_KEY
            ),
            allowMissingColumns=True,
        )
    return pairs, flagged_moves.drop("turn", "n_moves")


def _get_shared_suffix_moves(pairs: DataFrame, flagged_moves: DataFrame) -> DataFrame:
    """Return one row per pair and shared move that is flagged ``set_aside`` for at least one of the two owners."""
    directed_pairs = pairs.selectExpr(
        *_PAIR_KEY,
        "stack(2, member_a, member_b, member_b, member_a) AS (owner, partner)",
    )
    suffix_moves = with_sql_columns(
        skew_join(directed_pairs, flagged_moves.where("set_aside"), ["owner"]),
        owner="partner",
    )
    matched_moves = skew_join(
        suffix_moves,
        flagged_moves.withColumnRenamed("set_aside", "by_both"),
        ["owner", *_MOVE_KEY],
    )
    return matched_moves.where("NOT by_both OR owner = member_a")


def find_co_trading_owners(trades: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return owner pairs sharing at least ``min_shared`` moves, where a move is an (issuer, date, transaction code).

    This is an exact set-overlap join using prefix filtering. Each owner's ``min_shared - 1`` most frequent
    moves form a suffix that is excluded from candidate generation: a qualifying pair must also share a move
    in both prefixes, so a hot key on which everyone trades generates no pairs. A qualifying pair also shares
    further moves after its first, so blocks that are still oversized are split on their owners' next moves
    before pairing. Suffix moves and split moves are then verified only for the candidate pairs.
    """
    moves = materialize(
        trades.selectExpr("rptownercik AS owner", *_MOVE_KEY).distinct()
    )
    candidates, flagged_moves = _candidates(
        materialize(_flag_most_frequent_moves(moves, min_shared)), min_shared
    )
    overlap_aggs = aliased_columns(
        n_shared="count(trans_date)",
        first_date="min(trans_date)",
        last_date="max(trans_date)",
    )
    prefix_overlaps = materialize(candidates.groupBy(*_PAIR_KEY).agg(*overlap_aggs))
    suffix_overlaps = _get_shared_suffix_moves(
        prefix_overlaps, flagged_moves
    ).selectExpr(
        *_PAIR_KEY,
        "1L AS n_shared",
        "trans_date AS first_date",
        "trans_date AS last_date",
    )
    pairs = (
        prefix_overlaps.unionByName(suffix_overlaps)
        .groupBy(*aliased_columns(owner_a="member_a", owner_b="member_b"))
        .agg(
            *aliased_columns(
                n_shared="sum(n_shared)",
                first_date="min(first_date)",
                last_date="max(last_date)",
            )
        )
    )
    return with_jaccard_overlap(
        pairs.where(f"n_shared >= {min_shared:d}"), moves, "owner"
    )


@job
def cluster_buying(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 14,
    min_buyers: int = 3,
    ledger_location: str | None = None,
) -> DataFrame:
    """Find days on which several distinct owners bought the same issuer within a trailing window (default two weeks)."""
    return find_buying_clusters(
        filter_open_market_trades(ledger_from(spark, data_dir, ledger_location)),
        window_days,
        min_buyers,
    )


@job
def trading_episodes(
    spark: SparkSession,
    data_dir: str,
    max_gap_days: int = 7,
    ledger_location: str | None = None,
) -> DataFrame:
    """Sessionize purchases and sales into episodes to reveal trading programmes that span multiple filings."""
    return sessionize_trades(
        filter_open_market_trades(ledger_from(spark, data_dir, ledger_location)),
        max_gap_days,
    )


@job
def unusual_trade_size(
    spark: SparkSession, data_dir: str, factor: float = 10.0
) -> DataFrame:
    """Find filings that are far larger than the same owner's recent ones."""
    return find_outlier_filings(
        report_rows(RawTables(spark, data_dir).lines), factor=factor
    )


@job
def co_trading_pairs(
    spark: SparkSession,
    data_dir: str,
    min_shared: int = 3,
    ledger_location: str | None = None,
) -> DataFrame:
    """Find pairs of owners who repeatedly buy or sell the same issuer on the same day."""
    return find_co_trading_owners(
        filter_open_market_trades(ledger_from(spark, data_dir, ledger_location)),
        min_shared,
    )
