"""Storage locations for named tables: a directory of Parquet tables or a catalog database."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fieldtally.settings import StoredAs
from fieldtally.sources.paths import SharedPath
from fieldtally.sources.schemas import InputError, conform_to_schema

CATALOG_PREFIX = "catalog:"


class Location(ABC):
    """A set of tables addressed by name."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def read_input(self, name: str, mapping: StoredAs) -> DataFrame:
        """Read an input table and conform it to its declared schema.

        Raises ``InputError`` if the table is missing or its schema is incompatible.
        """
        try:
            df = self.read(mapping.table or name)
        except AnalysisException as error:
            raise InputError(
                f"input table {name} cannot be read at {self.address(mapping.table or name)} "
                f"({error.getCondition()})"
            ) from error
        return conform_to_schema(df, name, mapping.columns)

    def stream_input(
        self, name: str, mapping: StoredAs, files_per_batch: int | None
    ) -> DataFrame:
        """Stream an input table's existing and newly added files."""
        self.read_input(name, mapping)
        df = self._stream(
            create_file_stream_reader(self.spark, files_per_batch),
            mapping.table or name,
        )
        return conform_to_schema(df, name, mapping.columns)

    def create(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as a new table, failing if it already exists."""
        self._save(df.write.mode("errorifexists"), name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or overwrite a table with ``df``."""
        self._save(df.write.mode("overwrite"), name)

    @abstractmethod
    def address(self, name: str) -> str:
        """Return the path or qualified name of a table."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""

    @abstractmethod
    def _stream(self, reader: DataStreamReader, name: str) -> DataFrame: ...

    @abstractmethod
    def _save(self, writer: DataFrameWriter, name: str) -> None: ...


class ParquetFolder(Location):
    """A directory that stores each table as a file or subdirectory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = SharedPath(spark, folder)

    def address(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.address(name))

    def _stream(self, reader: DataStreamReader, name: str) -> DataFrame:
        path = self.address(name)
        if SharedPath(self.spark, path).is_file():
            # File streams only accept directories and globs, so match a single file with a glob.
            path = f"{self.folder}/{{{name}}}.parquet"
        return reader.schema(self.read(name).schema).parquet(path)

    def _save(self, writer: DataFrameWriter, name: str) -> None:
        writer.parquet(self.address(name))


class CatalogDatabase(Location):
    """A database in the session catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        super().__init__(spark)
        self.database = database

    def address(self, name: str) -> str:
        return f"{self.database}.{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.address(name))

    def _stream(self, reader: DataStreamReader, name: str) -> DataFrame:
        return reader.table(self.address(name))

    def _save(self, writer: DataFrameWriter, name: str) -> None:
        writer.saveAsTable(self.address(name))


def open_location(spark: SparkSession, location: str) -> Location:
    """Return the ``Location`` for a directory path or a ``catalog:<database>`` string."""
    location = str(location)
    if location.startswith(CATALOG_PREFIX):
        return CatalogDatabase(spark, location.removeprefix(CATALOG_PREFIX))
    return ParquetFolder(spark, location)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader with an optional limit on new files per micro-batch."""
    # By default, Spark silently skips files over a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
