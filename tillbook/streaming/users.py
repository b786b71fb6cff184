"""Incremental updates of the audience indicators from a stream of API pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tillbook.plans.users.extractions import RECENCY_ORDER
from tillbook.plans.users.kpis import (
    AUDIENCES,
    ATTRIBUTE_FIELDS,
    ATTRIBUTES,
    DEFAULT_AUDIENCE,
    AudienceCriteria,
    aggregate_attributes,
    indicator_rows,
    attributes_from_records,
)
from tillbook.sources.pages import decode_pages
from tillbook.sources.schemas import (
    INDICATORS_SCHEMA,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tillbook.sources.tables import Table
from tillbook.streaming.keyed_table import KeyedTable
from tillbook.streaming.runner import start

_LATEST_TRAITS_SCHEMA = build_schema(
    fetched_at=TIMESTAMP,
    page_id=LONG,
    position=INT,
    **dict.fromkeys(AUDIENCES, BooleanType()),
    age_as_leader=INT,
)
_COUNT_COLUMNS = (
    "n_users",
    *(f"n_{name}" for name in AUDIENCES),
    "n_leader_ages",
    "leader_years",
)


class IndicatorStream:
    """Maintains ``indicadores``, computed from the latest record for each user.

    ``latest_traits`` stores users partitioned by ranges of about a million ids. Each batch reads only
    the affected partitions, subtracts the superseded records from the running ``trait_counts`` and
    adds the new ones, so unchanged users are not re-aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        audience: AudienceCriteria = DEFAULT_AUDIENCE,
    ):
        users_schema = build_schema(id=LONG, latest=_LATEST_TRAITS_SCHEMA)
        counts_schema = build_schema(scope=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG))
        user_aggs = {"latest": F.max("latest")}
        part_expr = "pmod(shiftright(id, 20), 4096)"
        self._users = KeyedTable(
            spark, f"{out}/latest_traits", users_schema, ("id",), user_aggs, part_expr
        )
        count_aggs = {name: F.sum(name) for name in _COUNT_COLUMNS}
        self._counts = KeyedTable(
            spark, f"{out}/trait_counts", counts_schema, ("scope",), count_aggs
        )
        self._indicators = Table(spark, f"{out}/indicadores", INDICATORS_SCHEMA)
        self._audience = audience

    def start(
        self, pages: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming API pages. Unreadable pages are skipped without failing the query."""
        records = decode_pages(
            pages, "fetched_at", "page_id", fields=["id", *ATTRIBUTE_FIELDS]
        )
        users = attributes_from_records(
            records.filter(col("id").isNotNull()), self._audience
        )
        users = users.select("id", struct(*RECENCY_ORDER, *ATTRIBUTES).alias("latest"))
        return start(users, self._update, checkpoint_dir, interval)

    def result(self) -> DataFrame:
        """Return the four indicators as of the last batch. All are null before the first batch."""
        return (
            self._indicators.read()
            if self._indicators.exists()
            else self._from_counts()
        )

    def _update(self, users: DataFrame, batch_id: int) -> None:
        changelog = self._users.merge(batch_id, users)
        changelog = changelog.select(lit("all").alias("scope"), "latest.*", "sign")
        count_deltas = aggregate_attributes(changelog, ["scope"], weight="sign")
        self._counts.add(batch_id, count_deltas)
        self._indicators.replace(self._from_counts())

    def _from_counts(self) -> DataFrame:
        return indicator_rows(
            self._counts.read().agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
        )
