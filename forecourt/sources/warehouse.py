"""Access to source tables by logical name, using their declared schemas."""

from collections.abc import Mapping
from functools import cached_property
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources import files, schemas, scratch

_MANUAL_RETURNS_FILE = "manual_returns.csv"


class Warehouse:
    """A snapshot of the source tables; ``warehouse["listings"]`` returns a DataFrame.

    Each table is the Parquet file or directory ``<location>/<name>.parquet``. Its files are listed
    once, on first use, so all plans built on the same warehouse see the same rows.

    Args:
        location: The directory or URI containing the tables.
        tables: External tables, such as those from a catalog or another warehouse.
        renames: For each of ``tables``, a mapping from its column names to the declared ones.
        returns_file: A CSV file of manual returns that overrides the packaged one.
        check_columns: Whether to fail if a Parquet table is missing a declared column, which would
            otherwise be read as null. Requires a second file listing per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        tables: Mapping[str, DataFrame] | None = None,
        renames: Mapping[str, Mapping[str, str]] | None = None,
        returns_file: str | None = None,
        check_columns: bool = False,
    ) -> None:
        tables, renames = tables or {}, renames or {}
        if unknown_tables := sorted(renames.keys() - tables.keys()):
            raise ValueError(
                f"renames are given for {unknown_tables}, but not the tables themselves"
            )
        self.spark = spark
        self.location = str(location)
        self._returns_file = returns_file
        self._check_columns = check_columns
        self._outside = frozenset(tables)
        self._opened = {
            name: _conform_to_schema(name, df, renames.get(name, {}))
            for name, df in tables.items()
        }

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Warehouse":
        """Return ``source`` if it is a warehouse, or create a default one at that location."""
        return source if isinstance(source, Warehouse) else cls(spark, source)

    def __getitem__(self, name: str) -> DataFrame:
        self.pin(name)
        return self._opened[name]

    def pin(self, *names: str) -> None:
        """Cache these tables' file listings now, so files that arrive later are ignored."""
        for name in names:
            if name not in self._opened:
                self._opened[name] = self._open(name)

    def latest(self, name: str) -> DataFrame:
        """Read a table with a fresh file listing, for use in long-running streams."""
        return self._opened[name] if name in self._outside else self._open(name)

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's declared schema."""
        return self.spark.createDataFrame([], _get_declared_schema(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        if name in self._outside:
            raise ValueError(
                f"{name} can only be streamed from the warehouse's own folder"
            )
        reader = self.spark.readStream.schema(_get_declared_schema(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_file(self.spark, self._path(name)):
            # The file source requires a directory or a glob, so pass a single file as a glob.
            return reader.parquet(self._path(f"{{{name}}}"))
        return reader.parquet(self._path(name))

    @cached_property
    def manual_returns(self) -> DataFrame:
        """Car returns missing from the source systems, read from a manually maintained CSV."""
        path = self._returns_file or _stage_packaged_file(
            self.spark, _MANUAL_RETURNS_FILE
        )
        return read_csv(self.spark, path, schemas.MANUAL_RETURNS)

    def _open(self, name: str) -> DataFrame:
        schema = _get_declared_schema(name)
        path = self._path(name)
        if self._check_columns:
            _require_columns(name, self.spark.read.parquet(path))
        return self.spark.read.schema(schema).parquet(path)

    def _path(self, name: str) -> str:
        return files.join(self.location, f"{name}.parquet")


Source = str | Warehouse


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file, failing on a header mismatch or a malformed record."""
    return spark.read.csv(
        str(path), schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def _get_declared_schema(name: str) -> StructType:
    if name not in schemas.TABLES:
        raise KeyError(
            f"unknown table {name!r}; the tables are {', '.join(schemas.TABLES)}"
        )
    return StructType.fromDDL(schemas.TABLES[name])


def _require_columns(name: str, df: DataFrame) -> None:
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column
        for column in _get_declared_schema(name).names
        if column not in actual_columns
    ]:
        raise ValueError(f"the table given for {name} lacks the columns {missing}")


def _conform_to_schema(
    name: str, df: DataFrame, renames: Mapping[str, str]
) -> DataFrame:
    """Conform an external table to the declared names and types, dropping extra data columns."""
    renamed_df = df.withColumnsRenamed(dict(renames))
    schema = _get_declared_schema(name)
    _require_columns(name, renamed_df)
    if name == "page_views" and schemas.PAGE_VIEW_PARTITION in renamed_df.columns:
        schema.add(renamed_df.schema[schemas.PAGE_VIEW_PARTITION])
    return renamed_df.to(schema)


def _stage_packaged_file(spark: SparkSession, name: str) -> str:
    """Copy a package resource to shared storage, since executors cannot access the package."""
    staged_path = files.join(scratch.make_unique_path(spark), name)
    files.write_text(
        spark,
        staged_path,
        resources.files(__package__).joinpath(name).read_text("utf-8"),
    )
    return staged_path
