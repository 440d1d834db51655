"""Incrementally stage zip archives into the raw tables, so that every analysis can run on downloaded data.

The raw tables join lines by quarter, not by archive, so within a quarter all lines of a filing come
from a single archive: the first that has a trade, a submission line and an owner line for it, or else
the first with any line. The result doesn't depend on how the archives are split across runs.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingworks import schemas
from filingworks.catalog import job
from filingworks.functions.days import parse_day
from filingworks.functions.expressions import (
    with_sql_columns,
    is_blank,
    aliased_columns,
    non_blank,
)
from filingworks.operators.keyed import skew_join
from filingworks.operators.overlap import side_by_side
from filingworks.operators.steps import StepSize, in_steps
from filingworks.plans.archive_rejects import (
    as_rejects,
    rejects_table,
    short_lines,
    unsound_archives,
    warn_of_skipped,
    withdraw_rejections,
)
from filingworks.plans.cleaning import IS_TRADE, with_amounts
from filingworks.plans.ledger import ledger_from
from filingworks.scratch import (
    materialize,
    materialize_with_metrics,
    passing_scratch,
    new_scratch_path,
)
from filingworks.sources.archives import (
    ORDER_TYPE,
    list_archives,
    openable,
    with_archive_order,
    write_archive_folder,
)
from filingworks.sources.folders import exists, ensure_folder
from filingworks.sources.members import PUBLISHED_FIELDS, full_lines, parsed, tab_joined
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables, staged_table
from filingworks.sources.unzip import MEMBERS, STATUS_VALID

_MEMBER_BY_TABLE = dict(zip(schemas.LINE_TABLE_SCHEMAS, MEMBERS))
_SOURCE_SCHEMA = f"""
    src_quarter STRING, accession_number STRING, archive_id BIGINT, archive_order {ORDER_TYPE}, is_complete BOOLEAN"""
_ARCHIVE_SCHEMA = (
    "archive_id BIGINT, archive_no BIGINT, status STRING, landed_at TIMESTAMP"
)
_ARCHIVE_METADATA_COLUMNS = (
    "archive_id",
    "src_quarter",
    "status",
    "landed_at",
    "file_path",
)
_SOURCE_PRIORITY_ORDER = ("is_complete DESC", "archive_order")

# A line's position packs the archive number into the high bits and the line number into this many low bits.
_LINE_BITS = 32
_MAX_BROADCAST_ROWS = 250_000


def _build_source_candidates(records: dict[str, DataFrame]) -> DataFrame:
    """Return one row per archive and filing, flagging whether it has all the lines a ledger needs."""
    group_keys = ["archive_id", "archive_order", *schemas.FILING_KEY]
    flagged = {
        name: with_sql_columns(df, counts="true") for name, df in records.items()
    }
    flagged["nonderiv_trans"] = with_sql_columns(
        with_amounts(records["nonderiv_trans"]), counts=f"({IS_TRADE}) IS TRUE"
    )
    line_flags = (
        df.selectExpr(*group_keys, "counts", f"'{name}' AS kind")
        for name, df in flagged.items()
    )
    is_complete = " AND ".join(
        f"bool_or(counts AND kind = '{name}')" for name in flagged
    )
    return (
        reduce(DataFrame.union, line_flags)
        .groupBy(*group_keys)
        .agg(*aliased_columns(is_complete=is_complete))
    )


def _materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, with a broadcast hint if it is small to avoid shuffling the other join side."""
    materialized_df, metrics = materialize_with_metrics(df, n="count(*)")
    return materialized_df.hint(
        "broadcast" if metrics["n"] <= _MAX_BROADCAST_ROWS else "merge"
    )


@dataclass(frozen=True)
class StagingArea:
    """The staged ``tables`` by name, each filing's archive in ``sources``, the ``archives`` seen, and ``rejects``."""

    tables: dict[str, StoredTable]
    sources: StoredTable
    archives: StoredTable
    rejects: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str, n_buckets: int = 0) -> Self:
        """Return the staging area under ``data_dir``."""
        source_schema = StructType.fromDDL(_SOURCE_SCHEMA)
        archive_schema = StructType.fromDDL(_ARCHIVE_SCHEMA)
        return cls(
            {
                name: staged_table(spark, data_dir, name, n_buckets)
                for name in schemas.LINE_TABLE_SCHEMAS
            },
            StoredTable(
                spark,
                f"{data_dir}/filing_sources",
                source_schema,
                schemas.FILING_KEY,
                index=source_schema.names,
            ),
            StoredTable(
                spark,
                f"{data_dir}/staged_archives",
                archive_schema,
                ["archive_id"],
                index=archive_schema.names,
            ),
            rejects_table(spark, f"{data_dir}/rejects"),
        )

    def pending(self, archives: DataFrame) -> DataFrame:
        """Return the ``archives`` that are not fully processed, or that were invalid and have been redelivered."""
        processed = (
            self.archives.read(near=archives)
            .where("status IS NOT NULL")
            .selectExpr("struct(*) AS done")
        )
        join_condition = f"archive_id = done.archive_id AND (done.status = '{STATUS_VALID}' OR landed_at = done.landed_at)"
        return archives.join(processed, F.expr(join_condition), "left_anti")

    def add(self, archives: DataFrame) -> None:
        """Stage pending archives. Every step is idempotent, and their status is written last."""
        spark = archives.sparkSession
        with passing_scratch(spark), parsed(archives) as members:
            lines = {
                name: full_lines(members, member)
                for name, member in _MEMBER_BY_TABLE.items()
            }
            has_filing_key = (
                f"src_quarter IS NOT NULL AND {non_blank('accession_number')}"
            )
            records = {name: df.where(has_filing_key) for name, df in lines.items()}
            metadata = materialize(
                members.select(
                    *(
                        name
                        for name in _ARCHIVE_METADATA_COLUMNS
                        if name in members.columns
                    )
                ).distinct()
            )
            quarter_filter = F.col("src_quarter").isin(
                metadata.agg(F.collect_set("src_quarter")).first()[0]
            )
            archive_numbers, superseded = side_by_side(
                spark,
                partial(self._numbered, metadata.select("archive_id").distinct()),
                partial(
                    self._settle_sources,
                    _build_source_candidates(records),
                    quarter_filter,
                ),
            )

            rejects = [unsound_archives(members), short_lines(members)]
            write_tasks = []
            min_pos = archive_numbers.selectExpr(
                f"shiftleft(min(archive_no), {_LINE_BITS})"
            ).first()[0]
            range_filter = quarter_filter & (F.col("src_pos") >= min_pos)
            for name, df in records.items():
                rejects.append(
                    _rejects(
                        lines[name].where(is_blank("accession_number")),
                        "blank_accession",
                    )
                )
                rejects.append(
                    _rejects(
                        skew_join(df, superseded, superseded.columns, "left_semi"),
                        "superseded",
                    )
                )
                accepted = skew_join(df, superseded, superseded.columns, "left_anti")
                write_tasks.append(
                    partial(self._store, name, accepted, archive_numbers, range_filter)
                )
            side_by_side(
                spark,
                *write_tasks,
                partial(self._reject, metadata, reduce(DataFrame.union, rejects)),
            )
            warn_of_skipped(unsound_archives(members))
            statuses = metadata.select("archive_id", "status", "landed_at").distinct()
            self.archives.upsert(statuses.join(archive_numbers, "archive_id"))

    def _numbered(self, ids: DataFrame) -> DataFrame:
        """Assign each archive a stable ``archive_no``, so that line positions can be derived without a sort."""
        self.archives.insert_numbered(
            with_sql_columns(ids, status="NULL", landed_at="NULL"),
            ["archive_id"],
            "archive_no",
        )
        archive_numbers = self.archives.read(
            near=ids, columns=["archive_id", "archive_no"]
        )
        return _materialize_for_join(
            archive_numbers.join(ids, "archive_id", "left_semi")
        )

    def _settle_sources(
        self, candidates: DataFrame, quarter_filter: Column
    ) -> DataFrame:
        """Upsert the highest-priority archive for each filing, and return the superseded candidates.

        Existing lines are deleted before their filing's source is updated, so that a rerun can still identify them.
        """
        candidates = materialize(candidates)
        key = ", ".join(schemas.FILING_KEY)
        existing = skew_join(
            self.sources.read(quarter_filter, near=candidates),
            candidates.hint("merge"),
            schemas.FILING_KEY,
            "semi",
        )
        combined = with_sql_columns(candidates, is_new="true").unionByName(
            with_sql_columns(existing, is_new="false")
        )
        best_source_sql = f"first(archive_id) OVER (PARTITION BY xxhash64({key}), {key} ORDER BY {', '.join(_SOURCE_PRIORITY_ORDER)}, is_new)"
        lower_priority = with_sql_columns(combined, source_id=best_source_sql).where(
            "archive_id <> source_id"
        )
        superseded = materialize(
            lower_priority.select("archive_id", *schemas.FILING_KEY, "is_new")
        )
        if not (
            stale_sources := superseded.where("NOT is_new").drop("is_new")
        ).isEmpty():
            self._withdraw_superseded(
                _materialize_for_join(stale_sources), quarter_filter
            )
        self.sources.upsert_if_ahead(candidates, _SOURCE_PRIORITY_ORDER)
        return _materialize_for_join(superseded.where("is_new").drop("is_new"))

    def _store(
        self,
        table_name: str,
        lines: DataFrame,
        archive_numbers: DataFrame,
        range_filter: Column,
    ) -> None:
        """Add lines to a table, deduplicating against existing rows only if any match ``range_filter``."""
        positioned_lines = with_sql_columns(
            skew_join(lines, archive_numbers, ["archive_id"]),
            src_pos=f"shiftleft(archive_no, {_LINE_BITS}) + line_no",
        )

        def write(table: StoredTable) -> None:
            if (
                table.exists()
                and not table.read(range_filter, columns=table.key).isEmpty()
            ):
                table.insert_absent(
                    positioned_lines, by=["archive_id"], where=range_filter
                )
            else:
                table.append(positioned_lines)

        self.tables[table_name].update(write)

    def _reject(self, archives: DataFrame, new_rejects: DataFrame) -> None:
        withdraw_rejections(self.rejects, archives)
        self.rejects.insert_absent(new_rejects)

    def _withdraw_superseded(
        self, stale_sources: DataFrame, quarter_filter: Column
    ) -> None:
        """Move stored lines whose archive and filing match ``stale_sources`` to the rejects table."""

        def find_stale_lines(table: StoredTable) -> DataFrame:
            existing = table.read(
                quarter_filter, near=stale_sources, by=stale_sources.columns
            )
            return materialize(
                skew_join(existing, stale_sources, stale_sources.columns, "left_semi")
            )

        spark = stale_sources.sparkSession
        rejects = []
        delete_tasks = []
        stale_dfs = side_by_side(
            spark, *(partial(find_stale_lines, table) for table in self.tables.values())
        )
        for (name, table), stale_df in zip(self.tables.items(), stale_dfs):
            if not stale_df.isEmpty():
                member = _MEMBER_BY_TABLE[name]
                annotated = with_sql_columns(
                    stale_df,
                    member_name=f"'{member}'",
                    line_text=tab_joined(PUBLISHED_FIELDS[member]),
                )
                rejects.append(_rejects(annotated, "superseded"))
                delete_tasks.append(
                    partial(table.upsert, stale_df, delete_where="true")
                )
        if rejects:
            self.rejects.insert_absent(reduce(DataFrame.union, rejects))
            side_by_side(spark, *delete_tasks)


def _rejects(lines: DataFrame, reason: str) -> DataFrame:
    return as_rejects(with_sql_columns(lines, reason=f"'{reason}'"))


def stage_archives(
    spark: SparkSession,
    archives: str | DataFrame,
    data_dir: str,
    n_buckets: int | None = None,
    step_size: StepSize = StepSize(),
) -> StagingArea:
    """Load new archives, from a folder or a DataFrame, into the raw line tables under ``data_dir``.

    Archives staged by earlier runs are not reopened, and a run with no new archives writes nothing.
    Invalid archives, short lines, lines without an accession number and lines superseded by another
    archive go to the rejects table. A folder's backlog is committed in batches of ``step_size``.

    Submissions and owners are bucketed by accession number into ``n_buckets`` buckets, which is also the
    number of tasks that will join them. The first run fixes the bucket count. It defaults to the session's
    shuffle partitions, and 0 disables bucketing.
    """
    if any(
        exists(spark, f"{data_dir}/{name}.parquet")
        for name in schemas.LINE_TABLE_SCHEMAS
    ):
        raise FileExistsError(
            f"{data_dir} has raw tables that were not staged, which staged ones would hide"
        )
    n_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if n_buckets is None
        else n_buckets
    )
    staging = StagingArea.at(spark, data_dir, n_buckets)
    for table in staging.tables.values():
        ensure_folder(spark, table.location)
    with passing_scratch(spark):
        if isinstance(archives, str):
            pending = materialize(staging.pending(list_archives(spark, archives)))
            for batch in in_steps(pending, ["archive_order", "place"], step_size):
                staging.add(openable(batch, archives))
        elif not (pending := staging.pending(with_archive_order(archives))).isEmpty():
            staging.add(pending)
    return staging


@job
def archive_staging(
    spark: SparkSession,
    data_dir: str,
    first_run_before: str = "2025-08-01",
    location: str | None = None,
) -> DataFrame:
    """Stage the archives that landed before a cutoff date, then all archives twice, and return every staged line."""
    archives = RawTables(spark, data_dir).archives
    folder = new_scratch_path(spark, "archives")
    location = location or new_scratch_path(spark, "staged")
    before_cutoff = f"landed_at < TIMESTAMP '{parse_day(first_run_before)} 00:00:00Z'"
    for batch in (
        archives.where(before_cutoff),
        archives.where(f"NOT {before_cutoff}"),
    ):
        write_archive_folder(batch, folder)
        stage_archives(spark, folder, location)
    staged_dfs = (
        table.read().selectExpr(
            f"'{name}' AS table_name",
            "src_quarter",
            "archive_id",
            "line_no",
            "accession_number",
            "src_pos",
            f"{tab_joined(PUBLISHED_FIELDS[_MEMBER_BY_TABLE[name]])} AS field_text",
        )
        for name, table in stage_archives(spark, folder, location).tables.items()
    )
    return reduce(DataFrame.union, staged_dfs)


@job
def archive_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the zip archives as raw tables and build the ledger of all their trades, not just one per filing."""
    staging_dir = new_scratch_path(spark, "staged")
    stage_archives(spark, RawTables(spark, data_dir).archives, staging_dir)
    return ledger_from(spark, staging_dir)
