"""Helpers for running NumPy and Arrow code on executors in bounded-size chunks of text."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.tables import unused_column_name, flatten_struct
from forecourt.sources import files, scratch

# A chunk's intermediate arrays use tens of times its size in memory.
CHUNK_BYTES = 2**20

_MAX_BUFFERED_ROWS = 1_000_000

Chunk = Sequence[pa.Array]
Columns = Mapping[str, Any]

_contexts_with_library: WeakSet = WeakSet()


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``inputs``.

    ``compute`` receives one Arrow array per input and returns one value per row for each column.
    Only the inputs are serialized to Python. The first input, a string or array column, determines
    the chunk boundaries.
    """
    _distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch.flatten()):
                yield _to_record_batch(compute(*chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark never inlines it into a filter and evaluates it twice.
    compute_udf = arrow_udf(compute_batches, spark_schema).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    result_col = unused_column_name(df)
    return flatten_struct(
        df.withColumn(result_col, compute_udf(input_struct)), result_col
    )


def map_chunks(
    df: DataFrame,
    transform: Callable[[Iterator[Chunk]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to the chunks of each partition, producing any number of rows.

    The first column of ``df``, a string or array column, determines the chunk boundaries.
    """
    _distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _iter_chunks(batch.columns))
        return (
            _to_record_batch(columns, arrow_schema) for columns in transform(chunks)
        )

    return df.mapInArrow(map_partition, spark_schema)


def partial_sums(
    batches: Iterable[Columns], key_col: str, value_col: str
) -> Iterator[Columns]:
    """Sum ``value_col`` by ``key_col`` over as many batches as fit in a bounded buffer.

    This map-side aggregation greatly reduces the number of rows returned from Python. All other
    columns must be functionally dependent on the key.
    """

    def sum_by_key(buffer: list[Columns]) -> Columns:
        columns = {
            name: np.concatenate([batch[name] for batch in buffer])
            for name in buffer[0]
        }
        order = np.argsort(columns[key_col])
        group_starts = np.flatnonzero(np.append(True, np.diff(columns[key_col][order])))
        sums = np.add.reduceat(columns[value_col][order], group_starts)
        return {
            name: column[order[group_starts]] for name, column in columns.items()
        } | {value_col: sums}

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch[key_col])
        if n_rows >= _MAX_BUFFERED_ROWS:
            yield sum_by_key(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield sum_by_key(buffer)


def build_list_array(offsets: np.ndarray, values: np.ndarray | Columns) -> pa.ListArray:
    """Build a list array whose row ``i`` contains ``values[offsets[i]:offsets[i + 1]]``.

    A mapping of named arrays produces a list of structs.
    """
    if isinstance(values, Mapping):
        values = pa.record_batch(dict(values)).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _iter_chunks(columns: Chunk) -> Iterator[Chunk]:
    """Yield slices of about ``CHUNK_BYTES``. Rows are never split, regardless of their size."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    sizes = length_fn(columns[0]).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(sizes)]):
        yield [column[start:end] for column in columns]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _distribute_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors where it is not installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    zip_path = files.join(
        scratch.make_unique_path(spark), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, zip_path, archive.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
    _contexts_with_library.add(spark.sparkContext)
