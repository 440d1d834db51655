"""A report table that supports rolling back a bad load, with a change log for downstream consumers.

Loads are first-write-wins: an existing filing blocks the candidate rows of later loads for that filing.
Blocked rows are retained, and when a load is rolled back the earliest one per filing replaces its row. The
table ends up as if that load had never run, without touching the source lines or the other filings.

Each commit first writes a journal of its changes and blocked rows. The table's manifest then references
the new rows and that journal in a single update, so commits are atomic for readers.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingworks.catalog import job
from filingworks.functions.expressions import with_sql_columns
from filingworks.operators.keyed import KEY_HASH, first_per_key, with_key_hash
from filingworks.operators.overlap import side_by_side
from filingworks.plans.report import loaded_report_table, offers_of
from filingworks.scratch import materialize, new_scratch_path
from filingworks.sources.folders import literal_pattern
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import RawTables

_FILING_ID_COLUMN = "accession_number"
_CHANGE_SCHEMA = """
    commit_no INT, accession_number STRING, change_kind STRING,
    old_pos BIGINT, old_dollars DOUBLE, new_pos BIGINT, new_dollars DOUBLE"""


@dataclass(frozen=True)
class Commit:
    """An entry in a table's commit history: a load or its rollback, and the name of its journal."""

    commit_no: int
    load_no: int
    is_withdrawal: bool
    journal: str


def _build_upserts_and_tombstones(trades: DataFrame) -> DataFrame:
    """Return each filing's ``new`` row, if any, and an ``is_gone`` tombstone unless that row overwrites ``old``.

    A replacement from another quarter is in a different partition, so the old row must be deleted explicitly.
    """
    exploded = trades.selectExpr("*", "explode(array(false, true)) AS is_gone")
    changes = exploded.where(
        "IF(is_gone, new.src_quarter IS DISTINCT FROM old.src_quarter, new IS NOT NULL)"
    )
    return changes.selectExpr(
        _FILING_ID_COLUMN,
        "IF(is_gone, old.src_quarter, new.src_quarter) AS src_quarter",
        f"new.* EXCEPT ({_FILING_ID_COLUMN}, src_quarter)",
        "is_gone",
    )


@dataclass(frozen=True)
class LoggedReport:
    """The report ``table`` with its commit history. All loads and rollbacks must go through this class."""

    table: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Return the report at ``location``. The table is created by its first load."""
        return cls(loaded_report_table(spark, location))

    def commits(self) -> list[Commit]:
        """Return the commit history, oldest first."""
        return [
            Commit(**entry) for entry in self.table.manifest.notes.get("commits", ())
        ]

    def changes(self, after: int = 0) -> DataFrame:
        """Return the trades ``added``, ``removed`` or ``replaced`` per filing by each commit later than ``after``.

        A filing whose trade is unchanged has no row, even if a different load now supplies it.
        """
        return self._journals(
            self.commits()[after:], "changes", StructType.fromDDL(_CHANGE_SCHEMA)
        )

    def load(self, load_no: int, candidates: DataFrame) -> None:
        """Insert the ``candidates``, one per filing, that are not in the table. No-op if the load is already active."""
        self.prepare_load(load_no, candidates)()

    def prepare_load(self, load_no: int, candidates: DataFrame) -> Callable[[], None]:
        """Look up ``candidates`` in the current snapshot, and return a function that commits the load.

        If another run commits in the meantime, that function detects it before writing and repeats the lookup.
        """
        snapshot = LoggedReport(self.table.snapshot())
        if load_no in snapshot._standing_loads():
            return lambda: None
        candidates = materialize(
            with_sql_columns(candidates, load_no=f"{load_no:d}").select(
                *self.table.schema.names
            )
        )
        first_attempt = snapshot._planned_load(load_no, candidates)

        def commit(current: StoredTable) -> None:
            if current.manifest.version == snapshot.table.manifest.version:
                first_attempt()
            elif load_no not in LoggedReport(current)._standing_loads():
                LoggedReport(current)._planned_load(load_no, candidates)()

        return partial(self.table.update, commit)

    def withdraw(self, load_no: int) -> None:
        """Roll back a load and promote the rows it blocked. Idempotent; raises ``ValueError`` for an unknown load."""
        if all(commit.load_no != load_no for commit in self.commits()):
            raise ValueError(f"{self.table.location} has never had a load {load_no}")
        self.table.update(lambda current: LoggedReport(current)._withdraw(load_no))

    def _standing_loads(self) -> dict[int, Commit]:
        latest_commits = {commit.load_no: commit for commit in self.commits()}
        return {
            load_no: commit
            for load_no, commit in latest_commits.items()
            if not commit.is_withdrawal
        }

    def _planned_load(self, load_no: int, candidates: DataFrame) -> Callable[[], None]:
        """Read only the existing keys. Full rows are deferred to the commit, since another run may commit first."""
        existing_keys = (
            materialize(self.table.read(near=candidates, columns=[_FILING_ID_COLUMN]))
            if self.table.exists()
            else None
        )
        return partial(self._store, load_no, candidates, existing_keys)

    def _store(
        self, load_no: int, candidates: DataFrame, existing_keys: DataFrame | None
    ) -> None:
        if existing_keys is None:
            added, blocked = candidates, candidates.limit(0)
        else:
            flagged = materialize(
                candidates.join(
                    with_sql_columns(existing_keys, is_blocked="true"),
                    _FILING_ID_COLUMN,
                    "left",
                )
            )
            added = flagged.where("is_blocked IS NULL")
            blocked = flagged.where("is_blocked").drop("is_blocked")
        trades = added.selectExpr(
            _FILING_ID_COLUMN,
            "struct(src_pos, transdollars) AS new",
            "IF(false, new, NULL) AS old",
        )
        self.table.append(added, self._write_journal(load_no, trades, blocked))

    def _withdraw(self, load_no: int) -> None:
        active_loads = self._standing_loads()
        if not active_loads.pop(load_no, None):
            return
        loaded_rows = self.table.read().where(f"load_no = {load_no:d}")
        old_rows = loaded_rows.selectExpr(
            _FILING_ID_COLUMN, "struct(src_quarter, src_pos, transdollars) AS old"
        )
        blocked_schema = StructType([*self.table.schema]).add("commit_no", "integer")
        candidates = self._journals(
            list(active_loads.values()), "blocked", blocked_schema
        )
        # Selecting the replacements and joining them share one shuffle and one sort on the hashed key.
        join_keys = [KEY_HASH, _FILING_ID_COLUMN]
        replacements = first_per_key(
            with_key_hash(candidates, [_FILING_ID_COLUMN]), join_keys, ["commit_no"]
        )
        new_rows = replacements.select(
            *join_keys, F.struct(*self.table.schema.names).alias("new")
        ).hint("merge")
        trades = materialize(
            with_key_hash(old_rows, [_FILING_ID_COLUMN])
            .join(new_rows, join_keys, "left")
            .drop(KEY_HASH)
        )
        self.table.upsert(
            _build_upserts_and_tombstones(trades),
            delete_where="is_gone",
            notes=self._write_journal(load_no, trades),
        )

    def _write_journal(
        self, load_no: int, trades: DataFrame, blocked: DataFrame | None = None
    ) -> dict:
        """Journal each filing's ``old`` and ``new`` trade, and return the manifest notes that record the commit."""
        history = self.commits()
        commit = Commit(len(history) + 1, load_no, blocked is None, uuid.uuid4().hex)
        changes = trades.where("old.src_pos IS DISTINCT FROM new.src_pos").selectExpr(
            f"{commit.commit_no} AS commit_no",
            _FILING_ID_COLUMN,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'replaced' END AS change_kind",
            "old.src_pos AS old_pos",
            "old.transdollars AS old_dollars",
            "new.src_pos AS new_pos",
            "new.transdollars AS new_dollars",
        )
        changes.write.parquet(self._folder(commit, "changes"))
        if blocked is not None:
            with_sql_columns(blocked, commit_no=str(commit.commit_no)).write.parquet(
                self._folder(commit, "blocked")
            )
        return {"commits": [asdict(entry) for entry in (*history, commit)]}

    def _folder(self, commit: Commit, subfolder: str) -> str:
        return f"{self.table.location}/_journals/{commit.journal}/{subfolder}"

    def _journals(
        self, commits: Sequence[Commit], subfolder: str, schema: StructType
    ) -> DataFrame:
        folders = (
            literal_pattern(self._folder(commit, subfolder)) for commit in commits
        )
        return self.table.spark.read.schema(schema).parquet(*folders)


def roll_back_load(
    spark: SparkSession, table_location: str, load_no: int
) -> LoggedReport:
    """Roll back a load from the report table at ``table_location`` as if it had never run, and log the changes."""
    report = LoggedReport.at(spark, table_location)
    report.withdraw(load_no)
    return report


@job
def load_withdrawal(
    spark: SparkSession,
    data_dir: str,
    first_bad_quarter: str = "2024q3",
    last_bad_quarter: str = "2025q1",
    table_location: str | None = None,
) -> DataFrame:
    """Roll back a bad load from a report table written by concurrent runs, and return the full change log.

    Load 1 covers the quarters before the bad range and load 2 covers that range. Load 3 starts at the
    last bad quarter, and reads the table concurrently with load 2.
    """
    location = table_location or new_scratch_path(spark, "report")
    report = LoggedReport.at(spark, location)
    lines = RawTables(spark, data_dir).lines
    quarter = F.col("src_quarter")
    report.load(1, offers_of(lines, quarter < first_bad_quarter))
    pending_commits = side_by_side(
        spark,
        lambda: report.prepare_load(
            2, offers_of(lines, quarter.between(first_bad_quarter, last_bad_quarter))
        ),
        lambda: report.prepare_load(3, offers_of(lines, quarter >= last_bad_quarter)),
    )
    for commit in pending_commits:
        commit()
    return roll_back_load(spark, location, 2).changes()
