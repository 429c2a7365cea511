"""Holding a job's result against its statement in SQL."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from certfleet.plans import sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each table in a folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.read_parquet(str(files)).create_view(table.stem)
    return connection


def expected_table(name: str, data_dir: str) -> pa.Table:
    """What the SQL of that name gives for the tables in a folder."""
    with connect(data_dir) as connection:
        return connection.sql(sql.statement(name)).to_arrow_table()


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """How two tables differ in columns, types or rows, ignoring row order; empty if they do not."""
    if _columns(actual) != _columns(expected):
        return f"columns {_columns(actual)}, expected {_columns(expected)}"
    got, wanted = _rows(actual), _rows(expected)
    extra, missing = got - wanted, wanted - got
    if not extra and not missing:
        return ""
    return (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))
