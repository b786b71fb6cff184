"""Parquet table reads, overwrites and recoverable in-place partition rewrites."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import storage
from tillbook.sources.schemas import RAW_TABLE_SCHEMAS


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw input ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


@dataclass(frozen=True)
class Table:
    """A plain Parquet directory with a declared schema, readable by any tool."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def partition(self, value: str) -> "Table":
        """Return a table scoped to one value of the first partition column."""
        if not re.fullmatch(r"\w[\w.-]*", value):
            raise ValueError(f"{value!r} cannot be used as the name of a folder.")
        column, *subpartition_columns = self.partition_by
        schema = StructType([field for field in self.schema if field.name != column])
        return Table(
            self.spark,
            f"{self.path}/{column}={value}",
            schema,
            tuple(subpartition_columns),
        )

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        return self._read(self.path)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read()
            if self.exists()
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, discarding any pending rewrite."""
        if self._rewrite_is_pending():
            self._add_mark()
        self._write(df, self.path, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, self.path, "dynamic")

    def empty_partitions(self, values: Iterable[str]) -> None:
        """Truncate the partitions with these values of the first partition column."""
        folders = storage.glob(self.spark, f"{self.path}/{self.partition_by[0]}=*")
        for value in {folder.rpartition("=")[2] for folder in folders}.intersection(
            values
        ):
            stale_partition = self.partition(value)
            stale_partition.replace(
                create_local_dataframe(self.spark, [], stale_partition.schema)
            )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        df.to(self.schema).write.parquet(self.path, "append", list(self.partition_by))

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Like :meth:`replace_partitions`, but safe when ``df`` is derived from this table.

        An interrupted overwrite would lose rows that exist nowhere else, so ``df`` is first written
        in full to a staging directory, from which :meth:`recover` can complete the rewrite.
        """
        if self._rewrite_is_pending():
            raise RuntimeError(
                f"An earlier rewrite of {self.path} has to be recovered first."
            )
        self._write(df, self._stage, "static")
        self._add_mark()
        self.recover()

    def recover(self) -> None:
        """Apply any pending staged rewrite. Call this before deriving another from the table."""
        if self._rewrite_is_pending():
            self.replace_partitions(self._read(self._stage))
            self._add_mark()

    def _marks(self) -> int:
        """Count the append-only marker files: one when a rewrite is staged, another when it ends."""
        return len(storage.glob(self.spark, f"{self.path}.stage/marks/*"))

    def _add_mark(self) -> None:
        storage.touch(self.spark, f"{self.path}.stage/marks/{self._marks()}")

    def _rewrite_is_pending(self) -> bool:
        return self._marks() % 2 == 1

    @property
    def _stage(self) -> str:
        return f"{self.path}.stage/rows"

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).to(self.schema)

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.to(self.schema).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(path, mode="overwrite", partitionBy=list(self.partition_by))


def overwrite_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema.toNullable(), partition_by)
    table.replace(df)
    return table.read()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
