"""User ingestion job: loads API pages into four tables and computes their audience KPIs.

Output directory layout:

- ``users`` has one directory per load, whose tables are published atomically. ``users``,
  ``address``, ``company`` and ``bank`` have one row per user, and ``origins`` holds each user's
  lineage. A merge appends rows to all five under the load's ``merges`` directory, without reading
  or rewriting existing data, and readers take the latest row per user (merge-on-read).
- ``indicadores`` holds the KPIs.
- ``refused_extractions`` and ``set_aside`` list the extractions rejected by a load and the rows
  quarantined by merges, with the reasons.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tillbook.functions.columns import all_not_null
from tillbook.operators.constraints import require_constraints
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ranking import last_per_group
from tillbook.operators.validation import RejectedInput
from tillbook.plans.users.extractions import (
    RECENCY_ORDER,
    REQUIRED_FIELDS,
    validate_extractions,
    latest_valid_extractions,
    unpack_pages,
)
from tillbook.plans.users.flatten import TABLE_SCHEMAS, UserTables, split_records
from tillbook.plans.users.kpis import DEFAULT_AUDIENCE, AudienceCriteria, kpi_table
from tillbook.sources.loads import Loads, log_write
from tillbook.sources.paged_api import EXTRACTION_KEYS
from tillbook.sources.schemas import (
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from tillbook.sources.tables import Table, create_local_dataframe, overwrite_table
from tillbook.storage import materialize, temporary_scratch

log = logging.getLogger(__name__)

# Values of the action column: how a user has changed since the last full load.
KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"

_LINEAGE_FIELDS = {
    "source_id": LONG,
    "extraction_id": LONG,
    "page_id": LONG,
    "position": INT,
}
_ORIGINS_SCHEMA = build_schema(id=LONG, source_id=LONG, extraction_id=LONG, action=TEXT)
_STORED_SCHEMAS = {
    name: extend_schema(schema, fetched_at=TIMESTAMP, page_id=LONG, position=INT)
    for name, schema in {**TABLE_SCHEMAS, "origins": _ORIGINS_SCHEMA}.items()
}
_REJECTED_EXTRACTIONS_SCHEMA = build_schema(
    source_id=LONG, extraction_id=LONG, n_records=LONG, refusal=TEXT
)
_QUARANTINE_SCHEMA = build_schema(**_LINEAGE_FIELDS, id=LONG, reason=TEXT)


class UserStore:
    """Manages the user tables under ``out``. ``on_write`` is called per table a load writes."""

    def __init__(
        self, spark: SparkSession, out: str, on_write: Callable[[str], None] = log_write
    ):
        self.spark, self.out = spark, out
        self._loads = Loads(spark, f"{out}/users", on_write)
        self._refused = Table(
            spark, f"{out}/refused_extractions", _REJECTED_EXTRACTIONS_SCHEMA
        )
        self._set_aside = Table(spark, f"{out}/set_aside", _QUARANTINE_SCHEMA)

    def is_loaded(self) -> bool:
        """Return whether any load has been published."""
        return bool(self._loads.published())

    def tables(self, *origin_columns: str) -> UserTables:
        """Return a snapshot of the four tables, with ``origin_columns`` joined onto ``users``."""
        snapshot = {
            name: df.drop(*RECENCY_ORDER) for name, df in self._current().items()
        }
        origins_df = snapshot.pop("origins")
        tables = UserTables(**snapshot)
        if not origin_columns:
            return tables
        return tables._replace(
            users=tables.users.join(origins_df.select("id", *origin_columns), "id")
        )

    def refused_extractions(self) -> DataFrame:
        """Return the extractions rejected by the last load, with the reasons."""
        return self._refused.read_or_empty()

    def set_aside(self) -> DataFrame:
        """Return the unreadable pages and incomplete records quarantined by merges."""
        return self._set_aside.read_or_empty().distinct()

    def replace(self, records_df: DataFrame) -> None:
        """Atomically overwrite all tables from nested records, which must have unique ids."""
        self._publish(self._loads, _split_into_tables(records_df, KEPT))

    def load(self, pages_df: DataFrame, strict: bool = False) -> None:
        """Overwrite the tables with the latest valid extraction of each source.

        The tables are left unchanged if two sources supply the same id or, with ``strict``, if any
        extraction is rejected.
        """
        with temporary_scratch(self.spark):
            unpacked_df = materialize(unpack_pages(pages_df), "records")
            validation_df = materialize(validate_extractions(unpacked_df), "verdicts")
            self._report_refusals(
                validation_df.filter(col("refusal").isNotNull()), strict
            )
            latest_valid_df = broadcast_if_small(
                latest_valid_extractions(validation_df)
            )
            records_df = unpacked_df.filter(col("position").isNotNull())
            records_df = records_df.join(
                latest_valid_df, list(EXTRACTION_KEYS), "left_semi"
            )
            # The other tables are one-to-one with users, so their key constraints hold if its do.
            require_constraints(
                {"users": split_records(records_df).constraints()["users"]}
            )
            self.replace(records_df)

    def merge(self, pages_df: DataFrame) -> None:
        """Upsert the users from readable pages; no user is deleted.

        A record only replaces an older one, so pages may arrive out of order or be replayed.
        All tables are updated atomically, and the cost depends only on the incoming pages.
        """
        with temporary_scratch(self.spark):
            unpacked_df = materialize(unpack_pages(pages_df), "records")
            updates_df = last_per_group(
                unpacked_df.filter(all_not_null(*REQUIRED_FIELDS)),
                ["id"],
                RECENCY_ORDER,
            )
            updates_df = materialize(updates_df, "changes")
            self._put_aside(unpacked_df)
            load_paths = self._loads.published()
            target_store = self._merges(load_paths[-1]) if load_paths else self._loads
            self._publish(target_store, _split_into_tables(updates_df, INSERTED))

    def compact(self) -> None:
        """Write the current snapshot as a new load, so readers have no merges to apply."""
        self._publish(self._loads, self._current())

    def refresh_indicators(
        self, by_source: bool = False, audience: AudienceCriteria = DEFAULT_AUDIENCE
    ) -> DataFrame:
        """Rebuild ``indicadores`` from the stored tables, either overall or per source."""
        group_cols = ["source_id"] if by_source else []
        return overwrite_table(
            kpi_table(self.tables(*group_cols), group_cols, audience),
            f"{self.out}/indicadores",
        )

    def _merges(self, load_path: str) -> Loads:
        return Loads(self.spark, f"{load_path}/merges", self._loads.on_write)

    def _publish(self, store: Loads, tables: Mapping[str, DataFrame]) -> None:
        def write_table(name: str, path: str) -> None:
            Table(self.spark, path, _STORED_SCHEMAS[name]).replace(tables[name])

        store.publish({name: partial(write_table, name) for name in tables})

    def _current(self) -> dict[str, DataFrame]:
        load_paths = self._loads.published()[-1:]
        if not load_paths:
            return {
                name: create_local_dataframe(self.spark, [], schema)
                for name, schema in _STORED_SCHEMAS.items()
            }
        merge_paths = self._merges(*load_paths).published()
        tables = {
            name: self.spark.read.schema(schema).parquet(
                *(f"{path}/{name}" for path in load_paths + merge_paths)
            )
            for name, schema in _STORED_SCHEMAS.items()
        }
        return (
            {name: _get_latest_records(df) for name, df in tables.items()}
            if merge_paths
            else tables
        )

    def _report_refusals(self, rejected_df: DataFrame, strict: bool) -> None:
        self._refused.replace(rejected_df)
        if count := self._refused.read().count():
            message = f"{count} extraction(s) refused; the reasons are in {self._refused.path}."
            if strict:
                raise RejectedInput(message)
            log.warning(message)

    def _put_aside(self, unpacked_df: DataFrame) -> None:
        null_reasons = (
            when(col(name).isNull(), f"null_{name}") for name in REQUIRED_FIELDS
        )
        reason = coalesce(
            "problem", when(col("position").isNotNull(), coalesce(*null_reasons))
        )
        quarantine_df = (
            unpacked_df.withColumn("reason", reason)
            .dropna(subset="reason")
            .to(_QUARANTINE_SCHEMA)
        )
        self._set_aside.append(quarantine_df)


def run_users(
    pages_df: DataFrame, out: str, by_source: bool = False, strict: bool = False
) -> DataFrame:
    """Run a full load of the pages, then rebuild and return ``indicadores``."""
    store = UserStore(pages_df.sparkSession, out)
    store.load(pages_df, strict)
    return store.refresh_indicators(by_source)


def _split_into_tables(records_df: DataFrame, action: str) -> dict[str, DataFrame]:
    """Split records into the five stored tables. Records without page metadata sort as oldest."""
    recency_cols = [name for name in RECENCY_ORDER if name in records_df.columns]
    origins_df = records_df.withColumn("action", lit(action))
    return {**split_records(records_df, *recency_cols)._asdict(), "origins": origins_df}


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest row for each user. The first column must be the user id."""
    key = df.columns[0]
    if "action" not in df.columns:
        return last_per_group(df, [key], RECENCY_ORDER)
    # Merges mark every row as inserted; relabel it as replaced if the user was in the full load.
    is_loaded = col("action") != INSERTED
    is_update = ~is_loaded & bool_or(is_loaded).over(Window.partitionBy(key))
    action = when(is_update, REPLACED).otherwise(col("action"))
    labeled_df = df.withColumns({"loaded": is_loaded, "action": action})
    return last_per_group(labeled_df, [key], [*RECENCY_ORDER, "loaded"]).drop("loaded")
