"""Test CLI commands on self-describing stored tables: describe, compact and export, including time travel."""

import csv
import json
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from filingworks.cli import run_command
from filingworks.sources.stored import StoredTable

SCHEMA = "key string, value int, part string"


@pytest.fixture
def table(spark, tmp_path, large_tables):
    """Create a table with three versions: two inserts, then an upsert that updates one key and deletes another."""
    table = StoredTable(
        spark,
        f"{tmp_path}/my table",
        StructType.fromDDL(SCHEMA),
        ["key"],
        ["part"],
        ["value"],
        [],
    )
    table.insert_absent(spark.createDataFrame([("b", 1, "p"), ("a", 1, "q")], SCHEMA))
    table.insert_absent(spark.createDataFrame([("b", 2, "p"), ("c", 2, "p")], SCHEMA))
    table.upsert(
        spark.createDataFrame([("b", 0, "p"), ("c", 3, "p")], SCHEMA),
        delete_where="value = 0",
    )
    return table


def content(table):
    return {row.key: row.value for row in table.read().collect()}


def read_exported_rows(export_dir):
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(export_dir.glob("*.csv"))
    ]
    return parts[0][0], [row for part in parts for row in part[1:]]


def test_cli_describes_compacts_and_exports_table(spark, table, tmp_path, capsys):
    def run_cli(*command):
        run_command(spark, [*command, "--table", table.location])
        return capsys.readouterr().out

    def count_loads_by_partition():
        return {
            name: stats["loads"]
            for name, stats in json.loads(run_cli("describe"))["partitions"].items()
        }

    assert count_loads_by_partition() == {"part=p": 3, "part=q": 1}
    assert len(run_cli("compact").splitlines()) == 3
    assert count_loads_by_partition() == {"part=p": 1, "part=q": 1}
    run_cli("export", "--csv", f"{tmp_path}/now")
    run_cli("export", "--csv", f"{tmp_path}/then", "--version", "1")
    assert read_exported_rows(tmp_path / "now") == (
        ["KEY", "VALUE", "PART"],
        [["a", "1", "q"], ["c", "3", "p"]],
    )
    assert read_exported_rows(tmp_path / "then")[1] == [
        ["a", "1", "q"],
        ["b", "1", "p"],
    ]
    with pytest.raises(FileExistsError):
        run_cli("export", "--csv", f"{tmp_path}/now")


def test_exports_nested_and_binary_columns_as_text(spark, tmp_path):
    df = spark.sql(
        "SELECT 1 AS key, struct(2 AS id, array('x') AS place) AS turn, x'00FF' AS sketch"
    )
    StoredTable(spark, f"{tmp_path}/table", df.schema, ["key"]).append(df)
    run_command(
        spark, ["export", "--table", f"{tmp_path}/table", "--csv", f"{tmp_path}/csv"]
    )
    assert read_exported_rows(tmp_path / "csv")[1] == [
        ["1", '{"id":2,"place":["x"]}', "00FF"]
    ]
