"""Read and write bucketed Parquet files, so that joins and windows on the bucket column avoid a shuffle.

Spark supports bucketing only for catalog tables, so the files are temporarily registered as an external
table while they are written or a scan is planned. Dropping that table leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from filingworks.sources.folders import to_qualified_uri, literal_pattern


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.filingworks_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    column: str,
    n_buckets: int,
) -> None:
    """Use ``writer`` to write a new folder of Parquet files bucketed by ``column``."""
    path_options = {"path": to_qualified_uri(spark, folder), "__globPaths__": False}
    with _temporary_table_name(spark) as table_name:
        writer.bucketBy(n_buckets, column).saveAsTable(
            table_name, format="parquet", **path_options
        )


def read_bucketed(
    spark: SparkSession,
    location: str,
    folders: Sequence[str],
    schema: StructType,
    column: str,
    n_buckets: int,
) -> DataFrame:
    """Read ``folders`` under ``location`` as one bucketed table. They must all share the same bucket spec."""
    location = to_qualified_uri(spark, location)
    glob_pattern = (
        f"{literal_pattern(location)}/{{{','.join(map(literal_pattern, folders))}}}"
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS (basePath {_quote_sql_string(location)})"
            f" CLUSTERED BY ({column}) INTO {n_buckets:d} BUCKETS LOCATION {_quote_sql_string(glob_pattern)}"
        )
        return spark.table(table_name)
