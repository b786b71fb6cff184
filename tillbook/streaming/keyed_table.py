"""A merge-on-read table with one row per key, whose write cost scales with the micro-batch.

Payments and users never expire, so their state is too large to reread or rewrite for every batch.
Each batch appends only its own rows as a delta, and reads aggregate the stored rows by key. The
table is partitioned, for example by day or id range, and a batch that needs the previous rows for
its keys reads only their partitions. It reads only earlier batches, so replaying it after a restart
is idempotent.

A partition is compacted once its deltas are at least as large as its last snapshot, so each row is
rewritten only a few times on average. Folders older than the latest snapshot may be expired.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillbook import storage
from tillbook.functions.columns import all_of
from tillbook.sources.schemas import INT, LONG, extend_schema
from tillbook.sources.tables import Table, create_local_dataframe

_BATCH_FOLDER_PATTERN = re.compile(r"(.*/part=(-?\d+)/batch=(\d+)/whole=([01]))/[^/]+$")


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table at ``path``, with an aggregate in ``combine`` for each non-key column.

    ``part`` is a SQL expression that maps the keys to an integer partition id. It must not change
    during the table's lifetime. A partition needs at least ``fewest_to_fold`` batches to be compacted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    combine: Mapping[str, Column]
    part: str = "0"
    fewest_to_fold: int = 8

    def read(self) -> DataFrame:
        """Return the row for each key as of the last committed batch."""
        commit_markers = storage.glob(self.spark, f"{self.path}/_batches/*")
        end_batch_id = max(
            (int(marker.rpartition("/")[2]) + 1 for marker in commit_markers), default=0
        )
        return self._combined(
            self._rows(self._live_folders("*", end_batch_id).values())
        )

    def add(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert rows using the ``combine`` aggregates, without looking up previous values."""
        self._append(batch_id, updates)

    def merge(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Upsert rows using the ``combine`` aggregates and return a changelog for downstream tables.

        The changelog holds the previous rows of the updated keys with ``sign`` -1, and their new
        rows with ``sign`` 1.
        """
        updates, existing_df = self._append(batch_id, updates)
        updated_keys = updates.select(*(col(key).alias(f"_{key}") for key in self.keys))
        join_condition = all_of(
            col(key).eqNullSafe(col(f"_{key}")) for key in self.keys
        )
        before = self._combined(
            existing_df.join(updated_keys, join_condition, "left_semi")
        )
        after = self._combined(before.unionByName(updates))
        return after.withColumn("sign", lit(1)).unionByName(
            before.withColumn("sign", lit(-1))
        )

    def _append(self, batch_id: int, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Commit a batch and return its aggregated rows and the previous rows of its partitions."""
        if self._has_batch(batch_id + 1) or (
            batch_id and not self._has_batch(batch_id - 1)
        ):
            raise ValueError(
                f"{self.path} does not belong to this stream's progress folder."
            )
        updates, part_expr = storage.materialize(
            self._combined(updates), "updates"
        ), F.expr(self.part)
        updated_parts = ",".join(
            str(row[0]) for row in updates.select(part_expr).distinct().collect()
        )
        live_folders = (
            self._live_folders(f"{{{updated_parts}}}", batch_id)
            if updated_parts
            else {}
        )

        to_compact = {
            part: sizes
            for part, sizes in live_folders.items()
            if self._is_outweighed(sizes)
        }
        output_df = self._combined(updates.unionByName(self._rows(to_compact.values())))
        part_cols = {
            "part": part_expr,
            "batch": lit(batch_id),
            "whole": part_expr.isin(*to_compact).cast(INT),
        }
        storage_schema = extend_schema(self.schema, part=LONG, batch=LONG, whole=INT)
        table = Table(self.spark, self.path, storage_schema, tuple(part_cols))
        table.replace_partitions(
            output_df.withColumns(part_cols).hint("rebalance", "part")
        )
        storage.touch(self.spark, f"{self.path}/_batches/{batch_id}")
        return updates, self._rows(live_folders.values())

    def _has_batch(self, batch_id: int) -> bool:
        return storage.exists(self.spark, f"{self.path}/_batches/{batch_id}")

    def _is_outweighed(self, folder_sizes: Mapping[str, int]) -> bool:
        base_size, *delta_sizes = folder_sizes.values()
        return (
            len(folder_sizes) >= self.fewest_to_fold and sum(delta_sizes) >= base_size
        )

    def _live_folders(self, part_glob: str, end_batch_id: int) -> dict[int, Counter]:
        """Return each partition's folder sizes from its last snapshot to ``end_batch_id`` (exclusive)."""
        file_sizes = storage.glob(
            self.spark, f"{self.path}/part={part_glob}/batch=*/whole=*/*.parquet"
        )
        live_folders = defaultdict(Counter)
        for match in sorted(
            map(_BATCH_FOLDER_PATTERN.match, file_sizes),
            key=lambda match: int(match[3]),
        ):
            folder, part, batch_id, is_snapshot = match[1], *map(
                int, match.groups()[1:]
            )
            if batch_id < end_batch_id:
                if is_snapshot and folder not in live_folders[part]:
                    live_folders[part].clear()
                live_folders[part][folder] += file_sizes[match.string]
        return live_folders

    def _rows(self, partition_folders: Collection[Collection[str]]) -> DataFrame:
        if not partition_folders:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(folder for folders in partition_folders for folder in folders)
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in self.combine.items())
        )
