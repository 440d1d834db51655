"""Keyed tables on plain Parquet that support safe retries and concurrent writers."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from filingworks.functions.expressions import (
    with_sql_columns,
    coalesce_to_empty,
    aliased_columns,
)
from filingworks.operators.keyed import first_per_key, skew_join
from filingworks.operators.ordered import with_row_number
from filingworks.scratch import (
    materialize,
    materialize_with_metrics,
    materialized,
    passing_scratch,
)
from filingworks.sources.buckets import read_bucketed, write_bucketed
from filingworks.sources.files import is_arrow_accessible
from filingworks.sources.folders import (
    literal_pattern,
    get_partition_sizes,
    parse_partition_values,
    list_subfolders,
)
from filingworks.sources.key_index import lookup_keys, write_index
from filingworks.sources.manifest import (
    INSERT,
    SNAPSHOT,
    UPSERT,
    Load,
    Manifest,
    Overtaken,
    load_number,
)

logger = logging.getLogger(__name__)

_DELETED = StructField("_deleted", BooleanType())
_LOAD = StructField("load", StringType())

# Broadcast up to this many 8-byte key hashes to prefilter a scan, unless the table is too small to benefit.
_MAX_BROADCAST_KEYS = 4_000_000
_MIN_BYTES_TO_THIN = 32 << 20

# Loads below this size are faster to scan than to index, and are soon compacted anyway.
_MIN_BYTES_TO_INDEX = 8 << 20

_SORTED_ROW_GROUP_BYTES = 1 << 20


def _total_load_bytes(loads: Sequence[Load]) -> int:
    return sum(sum(load.sizes.values()) for load in loads)


@dataclass(frozen=True)
class StoredTable:
    """A table with a unique ``key``, created on first write. Key comparisons are null-safe.

    Each write goes to a new folder (a load) under ``location`` and becomes visible only once it is committed
    to the manifest. Readers therefore never see partial writes, failed jobs can be rerun, and no files are
    overwritten or deleted. On a commit conflict, the writer retries against the latest version.
    As loads accumulate in a partition, those of similar size are compacted; other partitions are untouched.
    An error is raised if ``location`` holds a table with a different schema, key or partitioning.

    The remaining fields configure the storage layout, which all writes and compactions preserve:

    - ``partition_by`` lists string partition columns, whose nulls read back as empty strings. An upsert only
      supersedes rows in its own partition, so moving a key also requires deleting it from the old partition.
    - ``sort_by`` sorts the rows and uses small row groups, so that lookups skip most of each load.
    - ``index`` lists the non-key columns to include in the key index; None disables the index.
    - ``bucket_by`` is the bucketing column. The first write fixes the bucket count at ``n_buckets``.

    Set ``is_narrow`` if rows hold little besides the key. When upserts make up most of such a table, the latest
    rows are selected in a single shuffle, as joining on the upserted keys would shuffle the data nearly three times.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    index: Sequence[str] | None = None
    bucket_by: str | None = None
    n_buckets: int = 0
    pinned: Manifest | None = None
    is_narrow: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> Self:
        """Open the table at ``location``, or a :meth:`snapshot` of it as of ``version`` (time travel).

        Each commit creates a version, which stays readable as long as its :meth:`unused_folders` are retained.
        """
        pinned_manifest = (
            None if version is None else Manifest.numbered(spark, location, version)
        )
        if not (
            definition := (
                pinned_manifest or Manifest.latest(spark, location, 0)
            ).definition
        ):
            raise FileNotFoundError(f"no table is defined at {location}")
        return cls(
            spark,
            location,
            **{**definition, "schema": StructType.fromDDL(definition["schema"])},
            pinned=pinned_manifest,
        )

    @property
    def manifest(self) -> Manifest:
        """The pinned manifest if set, otherwise the latest one, validated against the table definition."""
        if self.pinned:
            return self.pinned
        manifest = Manifest.latest(self.spark, self.location, len(self.partition_by))
        expected = self._definition
        for name in ("key", "partition_by", "schema"):
            if (actual := manifest.definition.get(name, expected[name])) != expected[
                name
            ]:
                raise ValueError(
                    f"{self.location} holds another table: its {name} is {actual}, not {expected[name]}"
                )
        return manifest

    def snapshot(self) -> Self:
        """Return the table pinned to its current version. Writing to a stale snapshot raises :class:`Overtaken`."""
        return replace(self, pinned=self.manifest)

    def update(self, transaction: Callable[[Self], None]) -> None:
        """Run ``transaction``, which may write once, on a snapshot. Retry with a new snapshot on each commit conflict."""
        while True:
            try:
                return transaction(self.snapshot())
            except Overtaken as conflict:
                if self.pinned:
                    raise
                logger.info("%s; starting again", conflict)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        manifest = self.manifest
        return bool(manifest.version or manifest.loads)

    def read(
        self,
        where: str | Column = "true",
        near: DataFrame | None = None,
        by: Sequence[str] = (),
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``columns`` (all by default) of the current rows matching ``where``. Empty before the first write.

        ``near`` is a pruning hint: pass a DataFrame if only the rows matching it on the key (or on ``by``,
        if given) are needed. Other rows may then be omitted. If the key index covers all requested columns,
        they are not read at all; otherwise they are filtered out before any shuffle.
        ``where`` and ``by`` may only reference columns that are immutable for a given key.
        """
        table = self.snapshot()
        columns = columns or self.schema.names
        loads = table.manifest.loads
        if near is not None:
            near = near.select(
                *(
                    F.col(name).cast(self.schema[name].dataType).alias(name)
                    for name in by or self.key
                )
            )
        is_covered_by_index = (
            near is not None and not by and {*columns} <= {*self._indexed_schema.names}
        )
        if (
            is_covered_by_index
            and any(load.n_index_files for load in loads)
            and is_arrow_accessible(self.spark, self.location)
        ):
            candidates_df = table._looked_up(near).where(where)
            df = self._newest(
                loads,
                lambda subset: candidates_df.where(
                    F.col("load").isin([load.name for load in subset])
                ),
            )
        else:
            prefilter = table._thinning(near)
            df = self._newest(
                loads, lambda subset: prefilter(table._scan(subset).where(where))
            )
        if any(load.kind == UPSERT for load in loads):
            df = df.where("_deleted IS NOT TRUE")
        return df.selectExpr(*columns)

    def highest(self, sequence_col: str) -> int:
        """Return the maximum of ``sequence_col``, or 0 if empty. A manifest note of the same name avoids the scan."""
        if (high_watermark := self.manifest.notes.get(sequence_col)) is not None:
            return high_watermark
        return (
            self.read().selectExpr(f"coalesce(max({sequence_col}), 0)").first()[0]
            if self.exists()
            else 0
        )

    def absent(
        self, df: DataFrame, by: Sequence[str] = (), where: str | Column = "true"
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        To narrow the scan, ``by`` can name a low-cardinality subset of the key and ``where`` can filter partitions.
        """
        if not self.exists():
            return df
        return self._match(
            df, self.read(where, near=df, by=by, columns=self.key), "left_anti"
        )

    def append(self, df: DataFrame, notes: Mapping[str, object] | None = None) -> None:
        """Append rows whose keys are known to be unique and new. ``notes``, if given, replaces the manifest's notes."""
        self.update(lambda table: table._add(self._conform(df), INSERT, notes))

    def insert_numbered(
        self, df: DataFrame, order_by: Sequence[str], sequence_col: str
    ) -> None:
        """Insert the :meth:`absent` rows, continuing the sequence in ``sequence_col`` in ``order_by`` order."""

        def write(table: Self) -> None:
            high_watermark = table.highest(sequence_col)
            numbered_df = with_row_number(
                table.absent(df), order_by, sequence_col, high_watermark + 1
            )
            table.append(
                numbered_df,
                {
                    **table.manifest.notes,
                    sequence_col: high_watermark + numbered_df.count(),
                },
            )

        self.update(write)

    def insert_absent(
        self, df: DataFrame, by: Sequence[str] = (), where: str | Column = "true"
    ) -> None:
        """Insert the :meth:`absent` rows of ``df``, which must have unique keys. Existing rows are never updated."""
        with passing_scratch(self.spark):
            # Large tables look up the keys first, so materialize the input to avoid computing it twice.
            incoming_df = (
                materialize(self._conform(df))
                if self.manifest.size > _MIN_BYTES_TO_INDEX
                else df
            )
            self.update(
                lambda table: table.append(table.absent(incoming_df, by, where))
            )

    def upsert(
        self,
        df: DataFrame,
        delete_where: str = "false",
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Upsert ``df``, which must have unique keys. Rows matching ``delete_where`` delete their key instead."""
        changes_df = with_sql_columns(df, _deleted=delete_where)

        def write(table: Self) -> None:
            if table.exists():
                table._add(self._conform(changes_df, "_deleted"), UPSERT, notes)
            else:
                table._add(
                    self._conform(changes_df.where("_deleted IS NOT TRUE")),
                    INSERT,
                    notes,
                )

        self.update(write)

    def upsert_if_ahead(
        self, df: DataFrame, order_by: Sequence[str], where: str = "true"
    ) -> None:
        """Upsert the first row per key by ``order_by``, unless the existing row sorts earlier or ties.

        ``order_by`` holds SQL sort expressions. Only existing rows with an incoming key are compared, and
        ``where`` can restrict the scan to their partitions. If no existing row is superseded, the load is
        written as a plain insert, which readers do not have to reconcile with older loads.
        """
        with materialized(
            first_per_key(self._conform(df), self.key, order_by)
        ) as incoming_df:

            def write(table: Self) -> None:
                if not table.exists():
                    return table.append(incoming_df)
                existing_df = self._match(
                    table.read(where, near=incoming_df), incoming_df, "left_semi"
                )
                combined_df = with_sql_columns(
                    incoming_df, _offered="true"
                ).unionByName(with_sql_columns(existing_df, _offered="false"))
                key_sql = ", ".join(self.key)
                flagged_df = with_sql_columns(
                    combined_df,
                    _contested=f"count(*) OVER (PARTITION BY xxhash64({key_sql}), {key_sql}) > 1",
                )
                with materialized(
                    first_per_key(flagged_df, self.key, [*order_by, "_offered"]).where(
                        "_offered"
                    )
                ) as changes_df:
                    write_changes = (
                        table.append
                        if changes_df.where("_contested").isEmpty()
                        else table.upsert
                    )
                    write_changes(changes_df)

            self.update(write)

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        self.update(lambda table: table._commit(self._conform(df), SNAPSHOT, kept=[]))

    def compact(self) -> list[str]:
        """Compact each partition into a single load and return the :meth:`unused_folders`.

        Partitions already in a single load are neither read nor rewritten, so historical quarters add no cost.
        """

        def merge_loads(table: Self) -> None:
            loads_to_merge, kept = table.manifest.scattered()
            if loads_to_merge:
                table._merge(
                    INSERT if any(load.sizes for load in kept) else SNAPSHOT,
                    loads_to_merge,
                    kept,
                )

        self.update(merge_loads)
        return self.unused_folders()

    def unused_folders(self) -> list[str]:
        """Return the paths of loads, or partitions within them, that were compacted, replaced or abandoned.

        They are safe to delete once no reader is using an earlier version.
        """
        manifest = self.manifest
        active_names = {load.name for load in manifest.loads}
        next_load_number = load_number(manifest.new_load_name(INSERT))
        unreferenced = (
            name
            for name in list_subfolders(self.spark, self.location, "load=*")
            if name not in active_names
        )
        unused = [name for name in unreferenced if load_number(name) < next_load_number]
        for load in (load for load in manifest.loads if not load.is_whole):
            written_partitions = get_partition_sizes(
                self.spark, f"{self.location}/{load.name}", len(self.partition_by)
            )
            unused += (
                f"{load.name}/{partition}"
                for partition in written_partitions
                if partition not in load.sizes
            )
        return [f"{self.location}/{name}" for name in sorted(unused)]

    @property
    def _definition(self) -> dict[str, object]:
        return {
            "schema": ", ".join(
                f"`{field.name}` {field.dataType.simpleString()}"
                for field in self.schema
            ),
            **{
                name: list(getattr(self, name))
                for name in ("key", "partition_by", "sort_by")
            },
            "index": None if self.index is None else list(self.index),
            "bucket_by": self.bucket_by,
        }

    @property
    def _indexed_schema(self) -> StructType:
        names = {*self.key, *self.partition_by, *(self.index or ())}
        return StructType(
            [*(field for field in self.schema if field.name in names), _DELETED]
        )

    def _newest(
        self, loads: Sequence[Load], scan: Callable[[Sequence[Load]], DataFrame]
    ) -> DataFrame:
        """Return the rows of ``loads``, including tombstones, that are not superseded by a later upsert in ``loads``."""
        df = scan(loads)
        upserts = [load for load in loads if load.kind == UPSERT]
        if not upserts:
            return df
        key_sql = ", ".join(dict.fromkeys([*self.key, *self.partition_by]))
        if self.is_narrow and 2 * _total_load_bytes(upserts) > _total_load_bytes(loads):
            versioned_df = with_sql_columns(
                df, _changed=f"max(load) OVER (PARTITION BY {key_sql})"
            )
            return versioned_df.where("_changed = load").drop("_changed")
        join_key = aliased_columns(_key=f"struct({key_sql})")
        latest_upserts_df = (
            scan(upserts).groupBy(*join_key).agg(*aliased_columns(_changed="max(load)"))
        )
        versioned_df = skew_join(
            df.select("*", *join_key), latest_upserts_df, ["_key"], "left"
        )
        return versioned_df.where("_changed IS NULL OR _changed <= load").drop(
            "_key", "_changed"
        )

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        schema = StructType([*self.schema, _DELETED, _LOAD])
        n_buckets = self.manifest.n_buckets
        folders = [folder for load in loads for folder in load.folders]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        if n_buckets:
            df = read_bucketed(
                self.spark, self.location, folders, schema, self.bucket_by, n_buckets
            )
        else:
            paths = (literal_pattern(f"{self.location}/{folder}") for folder in folders)
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.location)
                .parquet(*paths)
            )
        return with_sql_columns(df, **coalesce_to_empty(*self.partition_by))

    def _looked_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the indexed columns of rows that may match ``keys_df``. Loads too small to index are read in full."""
        loads = self.manifest.loads
        schema = self._indexed_schema
        index_file_counts = {
            load.name: load.n_index_files for load in loads if load.n_index_files
        }
        candidates_df = materialize(
            lookup_keys(keys_df, self.location, index_file_counts, schema)
        )
        for load in loads:
            if load.n_index_files and not load.is_whole:
                active_partitions = [
                    F.lit(parse_partition_values(partition)) for partition in load.sizes
                ]
                candidates_df = candidates_df.where(
                    (F.col("load") != load.name)
                    | F.array(*self.partition_by).isin(active_partitions)
                )
        return candidates_df.union(
            self._scan([load for load in loads if not load.n_index_files]).select(
                *candidates_df.columns
            )
        )

    def _thinning(self, near: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
        if (
            near is not None
            and self.manifest.loads
            and self.manifest.size >= _MIN_BYTES_TO_THIN
        ):
            key_hash = F.xxhash64(*near.columns)
            hashes_df, metrics = materialize_with_metrics(
                near.select(key_hash.alias("_hash")).distinct(), n="count(*)"
            )
            if metrics["n"] <= _MAX_BROADCAST_KEYS:
                return lambda df: df.join(
                    F.broadcast(hashes_df), key_hash == F.col("_hash"), "semi"
                )
        return lambda df: df

    def _match(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        join_key = f"struct({', '.join(self.key)}) AS _key"
        return skew_join(
            left_df.selectExpr("*", join_key),
            right_df.selectExpr(join_key),
            ["_key"],
            how,
        ).drop("_key")

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        return df.selectExpr(*cast_exprs, *extra_cols)

    def _add(
        self, df: DataFrame, kind: str, notes: Mapping[str, object] | None
    ) -> None:
        table = self._commit(df, kind, self.manifest.loads, notes)
        # Compaction conflicts are safe to ignore: the writer that committed first will pick up the same loads.
        with suppress(Overtaken):
            while merge_plan := table.manifest.next_merge():
                table = table._merge(*merge_plan)

    def _merge(
        self, kind: str, loads_to_merge: Sequence[Load], kept: Sequence[Load]
    ) -> Self:
        """Commit a single load that replaces ``loads_to_merge``. Tombstones are retained only in an upsert load."""
        df = self._newest(loads_to_merge, self._scan).drop("load")
        df = df if kind == UPSERT else df.where("_deleted IS NOT TRUE").drop("_deleted")
        return self._commit(df.hint("rebalance", *self.partition_by), kind, kept)

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        kept: Sequence[Load],
        notes: Mapping[str, object] | None = None,
    ) -> Self:
        """Write ``df`` as a new load, commit it with the ``kept`` loads as the next version, and return that snapshot."""
        base_manifest = self.manifest
        n_buckets = base_manifest.n_buckets if self.exists() else self.n_buckets
        draft_manifest = Manifest(
            base_manifest.version + 1,
            (),
            n_buckets,
            base_manifest.notes if notes is None else notes,
            self._definition,
        )
        load = replace(self, pinned=draft_manifest)._write(
            df, base_manifest.new_load_name(kind)
        )
        manifest = replace(
            draft_manifest, loads=[load for load in (*kept, load) if load.sizes]
        )
        manifest.publish(self.spark, self.location)
        logger.info("stored %s/%s", self.location, load.name)
        return replace(self, pinned=manifest)

    def _write(self, df: DataFrame, load_name: str) -> Load:
        folder = f"{self.location}/{load_name}"
        n_buckets = self.manifest.n_buckets
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        if n_buckets:
            df = df.repartition(n_buckets, self.bucket_by)
        elif self.sort_by:
            df = df.orderBy(*self.partition_by, *self.sort_by)
            options["parquet.block.size"] = _SORTED_ROW_GROUP_BYTES
        writer = df.write.options(**options).partitionBy(list(self.partition_by))
        if n_buckets:
            write_bucketed(self.spark, writer, folder, self.bucket_by, n_buckets)
        else:
            writer.parquet(folder)

        load = Load(
            load_name, get_partition_sizes(self.spark, folder, len(self.partition_by))
        )
        if (
            self.index is None
            or not load.sizes
            or sum(load.sizes.values()) < _MIN_BYTES_TO_INDEX
        ):
            return load
        index_df = self._scan([load]).select(*self._indexed_schema.names)
        return replace(load, n_index_files=write_index(index_df, self.key, folder))
