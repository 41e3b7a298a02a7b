"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapshot_lake import schemas
from snapshot_lake.sources.exports import EXPORT_SCHEMAS


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def raw_row(
    indice: str = "IDX",
    date: str = "20250725",
    codigo: str | None = "ALFA3",
    **overrides,
) -> dict:
    """Build a valid raw holdings row; keyword arguments override the defaults."""
    return {
        "upload_id": 1,
        "object_key": f"raw/dt_particao={date}/{indice}.parquet",
        "uploaded_at": utc("2025-07-25 21:00"),
        "indice": indice,
        "dt_particao": date,
        "codigo": codigo,
        "acao": codigo and codigo[:4],
        "tipo": "ON",
        "qtde_teorica": "1.000",
        "part_percent": 1.0,
        **overrides,
    }


def create_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, rows, schemas.RAW_HOLDINGS)


def composition_file(
    *records: str, line_end: str = "\r\n", charset: str = "latin-1"
) -> bytes:
    """Build an encoded composition file with two header lines, the given records and two footer lines."""
    lines = [
        "IDX - Carteira",
        "Código;Ação;Tipo;Qtde. Teórica;Part. (%)",
        *records,
        "Total;;;9;100,000;",
        "Redutor;;;1,5;;",
    ]
    return (line_end.join(lines) + line_end).encode(charset)


def make_download(
    path: str,
    content: bytes,
    indice: str = "IDX",
    date: str = "2025-07-25",
    modified_time: str = "21:00",
) -> dict:
    return {
        "path": path,
        "indice": indice,
        "snapshot_date": dt.date.fromisoformat(date),
        "modified_at": utc(f"{date} {modified_time}"),
        "size_bytes": len(content),
        "content": content,
    }


def make_notification(
    event_id: int, key: str, received_at: str = "2025-07-25 21:00"
) -> dict:
    return {
        "event_id": event_id,
        "received_at": utc(received_at),
        "body": json.dumps({"Records": [{"s3": {"object": {"key": key}}}]}),
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def list_data_files(location: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden Parquet file under ``location`` to its modification time."""
    root = Path(str(location).removeprefix("file:"))
    files = {path.relative_to(root): path for path in root.rglob("*.parquet")}
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in files.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job that reads them fails, and restore them on exit."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    for file in originals:
        file.write_text("deliberately not Parquet")
    try:
        yield
    finally:
        for file, (content, mtime_ns) in originals.items():
            assert file.exists(), f"{file} was moved"
            file.write_bytes(content)
            os.utime(file, ns=(mtime_ns, mtime_ns))


def run_sql(export_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each export in ``export_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in EXPORT_SCHEMAS:
            connection.read_parquet(f"{export_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float error from summation order."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(field.type) for field in actual.schema] == [
        _normalize_type_name(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list<{_normalize_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct<{', '.join(f'{field.name}: {_normalize_type_name(field.type)}' for field in data_type)}>"
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
