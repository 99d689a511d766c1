"""Write Parquet source tables from row dicts. Omitted columns default to null."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.schemas import TABLES


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLES[table]))


def write_warehouse(warehouse_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write each source table as a Parquet directory. Tables missing from ``tables`` are empty."""
    for table in TABLES:
        append_file(warehouse_dir, table, tables.get(table, []))
    return str(warehouse_dir)


def append_file(warehouse_dir: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a table. Dates, timestamps and decimals may be strings."""
    schema = arrow_schema(table)
    table_dir = Path(warehouse_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    typed_rows = [_coerce_value(row, pa.struct(schema)) for row in rows]
    filename = f"part-{len(list(table_dir.iterdir())):04}.parquet"
    # Spark ignores files prefixed with "_", so a running stream never reads a partial write.
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), table_dir / f"_{filename}")
    (table_dir / f"_{filename}").rename(table_dir / filename)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(item, data_type.field(name).type)
            for name, item in value.items()
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    if pa.types.is_decimal(data_type):
        return Decimal(value)
    if pa.types.is_date(data_type) and isinstance(value, str):
        return date.fromisoformat(value)
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value
