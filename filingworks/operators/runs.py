"""Sessionization of dates into runs separated by long gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from filingworks.functions.expressions import with_sql_columns


def with_run_start(
    daily_totals: DataFrame,
    key: Sequence[str],
    date_col: str,
    max_gap_days: int,
    output_col: str,
) -> DataFrame:
    """Add the start date of each row's run; a key's run ends at a gap of more than ``max_gap_days``.

    Each key is processed by one task, so pass daily totals rather than individual events to bound its row count.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(key)} ORDER BY {date_col})"
    run_starts = with_sql_columns(
        daily_totals,
        **{
            output_col: f"IF(datediff({date_col}, lag({date_col}) {over_clause}) <= {max_gap_days:d}, NULL, {date_col})"
        },
    )
    return with_sql_columns(
        run_starts, **{output_col: f"max({output_col}) {over_clause}"}
    )
