"""Publish multiple tables atomically.

A load writes its tables to a new numbered directory, followed by an empty ``_PUBLISHED`` marker.
Readers ignore directories without the marker, so a failure at any point leaves them on the previous
load, and a retry uses the next number. Nothing is overwritten; retention is left to the owner.
"""

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from tillbook import storage
from tillbook.session import run_concurrently

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"


def log_write(table: str) -> None:
    """Log the table being written. This is the default progress callback for a load."""
    log.info("Writing %s.", table)


@dataclass(frozen=True)
class Loads:
    """Versioned loads under ``root``. ``on_write`` receives each table name before its write."""

    spark: SparkSession
    root: str
    on_write: Callable[[str], None] = log_write

    def published(self) -> list[str]:
        """Return the directories of all published loads, oldest first."""
        marker_paths = storage.glob(
            self.spark, f"{self.root}/load-*/{_PUBLISHED_MARKER}"
        )
        return [
            self._folder(load_number)
            for load_number in sorted(map(_parse_load_number, marker_paths))
        ]

    def current(self, *tables: str) -> list[str | None]:
        """Return the path of each table's latest published version, from a consistent snapshot."""
        newest_first = self.published()[::-1]
        path_exists = partial(storage.exists, self.spark)
        return [
            next(
                filter(
                    path_exists, (f"{load_dir}/{table}" for load_dir in newest_first)
                ),
                None,
            )
            for table in tables
        ]

    def publish(self, writers: Mapping[str, Callable[[str], None]]) -> None:
        """Call each table's writer with its output path, then publish all tables atomically."""
        existing_loads = storage.glob(self.spark, f"{self.root}/load-*")
        load_dir = self._folder(
            max(map(_parse_load_number, existing_loads), default=0) + 1
        )

        def write_table(table: str) -> None:
            self.on_write(table)
            writers[table](f"{load_dir}/{table}")

        try:
            run_concurrently(
                self.spark, [partial(write_table, table) for table in writers]
            )
        except BaseException:
            log.error(
                "The load %s failed; readers stay on the one before it.", load_dir
            )
            raise
        storage.touch(self.spark, f"{load_dir}/{_PUBLISHED_MARKER}")

    def _folder(self, load_number: int) -> str:
        return f"{self.root}/load-{load_number:06}"


def _parse_load_number(path: str) -> int:
    return int(re.findall(r"/load-(\d+)", path)[-1])
