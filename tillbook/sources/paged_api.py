"""Fetch user directories from an API paginated with ``limit`` and ``skip``.

Each request is a DataFrame row. The first page of each directory provides the total record count,
which determines the remaining offsets. Executors then fetch those pages in parallel.
"""

import http.client
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.operators.ranking import last_per_group
from tillbook.operators.validation import RejectedInput
from tillbook.sources.pages import BAD_BODY, parse_pages
from tillbook.sources.schemas import INT, LONG, TEXT, USER_PAGES_SCHEMA, extend_schema
from tillbook.sources.tables import Table, overwrite_table

log = logging.getLogger(__name__)

PAGE_SIZE = 30
TIMEOUT_SECONDS = 30
EXTRACTION_KEYS = ("source_id", "extraction_id")
REQUEST_KEYS = (*EXTRACTION_KEYS, "page_skip")
# Outcomes for readable responses. Unreadable responses use their problem value as the outcome.
SHORT, OK = "short", "ok"

LANDED_PAGES_SCHEMA = extend_schema(
    USER_PAGES_SCHEMA, outcome=TEXT, n_users=INT, planned_total=LONG
)
_PAGES_PER_BLOCK = 1_000
# None means no response was received; the others are transient HTTP errors.
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)


class PageSource(Protocol):
    """Interface for fetching API pages."""

    def fetch(self, requests_df: DataFrame, page_size: int) -> DataFrame:
        """Add ``page_id``, ``fetched_at``, ``http_status`` and ``body`` to each request.

        The status is null if no response was received.
        """


@dataclass(frozen=True)
class RecordedPageSource:
    """Page source that replays recorded responses, using the latest one for each request."""

    pages: DataFrame

    def extractions(self) -> DataFrame:
        """Return the distinct extraction keys in the recorded pages."""
        return self.pages.select(*EXTRACTION_KEYS).distinct()

    def fetch(self, requests_df: DataFrame, page_size: int) -> DataFrame:
        responses_df = last_per_group(self.pages, REQUEST_KEYS, ["page_id"])
        return requests_df.join(responses_df.hint("merge"), list(REQUEST_KEYS), "left")


@dataclass(frozen=True)
class HttpPages:
    """Page source that calls ``url``, which may contain a ``{source_id}`` placeholder.

    ``connections`` is the number of tasks that call the API concurrently. One missing page fails
    the whole extraction, so transient errors are retried after each delay in ``retry_pauses``, in
    seconds. ``opener`` has the signature of ``urlopen``; override it to add credentials.
    """

    url: str
    timeout: float = TIMEOUT_SECONDS
    connections: int = 8
    retry_pauses: tuple[float, ...] = (1, 5)
    opener: Callable = urllib.request.urlopen

    def fetch(self, requests_df: DataFrame, page_size: int) -> DataFrame:
        url = self.url
        timeout = self.timeout
        retry_delays = self.retry_pauses
        opener = self.opener

        def fetch_page(source_id: int, skip: int) -> tuple[int | None, str | None]:
            query = urllib.parse.urlencode({"limit": page_size, "skip": skip})
            url_prefix = url.replace("{source_id}", str(source_id)) + (
                "&" if "?" in url else "?"
            )
            try:
                with opener(url_prefix + query, timeout=timeout) as response:
                    return response.status, response.read().decode(
                        "utf-8", errors="replace"
                    )
            except urllib.error.HTTPError as error:
                return error.code, None
            except (OSError, http.client.HTTPException):
                return None, None

        def fetch_with_retries(
            source_id: int, skip: int
        ) -> tuple[int | None, str | None]:
            for delay in retry_delays:
                status, body = fetch_page(source_id, skip)
                if status not in _RETRYABLE_STATUSES:
                    return status, body
                time.sleep(delay)
            return fetch_page(source_id, skip)

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                # Response bodies are large, so yield each one before fetching the next.
                for i in range(len(batch)):
                    requested_at = datetime.now(timezone.utc).replace(tzinfo=None)
                    status, body = fetch_with_retries(
                        batch["source_id"].iat[i], batch["page_skip"].iat[i]
                    )
                    yield batch.iloc[[i]].assign(
                        fetched_at=requested_at, http_status=status, body=body
                    )

        response_fields = {
            name: USER_PAGES_SCHEMA[name].dataType
            for name in ("fetched_at", "http_status", "body")
        }
        return (
            requests_df.repartition(self.connections, *REQUEST_KEYS)
            .mapInPandas(
                fetch_partition, extend_schema(requests_df.schema, **response_fields)
            )
            .withColumn("page_id", xxhash64(*REQUEST_KEYS))
        )


def fetch_extractions(
    source: PageSource,
    extractions_df: DataFrame,
    landing_dir: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Fetch all pages of the extractions, write each once under ``landing_dir``, and return them.

    The result has one row per request, with its ``outcome`` and ``n_users``. The total is taken
    from the first page, so a user directory that shrinks mid-extraction produces ``short`` pages
    instead of silently losing users. Downstream steps read the landed copy and never call the API
    again. The :func:`build_extraction_report` output is written to ``<landing_dir>/extractions``.
    """
    spark = extractions_df.sparkSession

    def fetch_and_persist(requests_df: DataFrame, wave: str) -> DataFrame:
        table = Table(spark, f"{landing_dir}/pages/wave={wave}", LANDED_PAGES_SCHEMA)
        table.replace(
            _classify_responses(source.fetch(requests_df, page_size), page_size)
        )
        return table.read()

    first_pages_df = fetch_and_persist(
        extractions_df.select(*EXTRACTION_KEYS, lit(0).cast("long").alias("page_skip")),
        "first",
    )
    pages_df = first_pages_df.union(
        fetch_and_persist(
            _plan_remaining_requests(first_pages_df, page_size), "further"
        )
    )
    report_path = f"{landing_dir}/extractions"
    if (
        failed_count := overwrite_table(build_extraction_report(pages_df), report_path)
        .where("failed")
        .count()
    ):
        log.warning(
            "%d extraction(s) failed; they are listed in %s.", failed_count, report_path
        )
    return pages_df


def build_extraction_report(pages_df: DataFrame) -> DataFrame:
    """Return one summary row per extraction, marked ``failed`` if any request is not ``ok``."""
    failed_count = count_if(col("outcome") != OK)
    return pages_df.groupBy(*EXTRACTION_KEYS).agg(
        count("*").alias("n_requests"),
        failed_count.alias("n_failed"),
        zeroifnull(F.sum("n_users")).alias("n_users"),
        (failed_count > 0).alias("failed"),
    )


def read_paged_json(
    spark: SparkSession,
    source: PageSource,
    landing_dir: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Extract a single user directory and return its pages, raising if any request fails."""
    extraction_df = spark.sql("SELECT 1L AS source_id, 1L AS extraction_id")
    pages_df = fetch_extractions(source, extraction_df, landing_dir, page_size)
    failure = (
        pages_df.where(col("outcome") != OK).drop("body").orderBy("page_skip").first()
    )
    if failure:
        raise RejectedInput(
            f"The page at offset {failure.page_skip} is {failure.outcome} "
            f"(HTTP status {failure.http_status})."
        )
    return pages_df.select(*USER_PAGES_SCHEMA.names)


def _plan_remaining_requests(first_pages_df: DataFrame, page_size: int) -> DataFrame:
    """Generate the remaining page offsets in blocks, so no task enumerates an entire source."""
    max_offset = col("planned_total") - 1
    block_size = page_size * _PAGES_PER_BLOCK
    block_starts = sequence(lit(page_size), max_offset, lit(block_size))
    offsets = sequence(
        "block", least(col("block") + block_size - 1, max_offset), lit(page_size)
    )
    return (
        first_pages_df.where(max_offset >= page_size)
        .select(*EXTRACTION_KEYS, "planned_total", explode(block_starts).alias("block"))
        .repartition(*EXTRACTION_KEYS, "block")
        .select(*EXTRACTION_KEYS, explode(offsets).alias("page_skip"), "planned_total")
        .where(col("page_skip") > 0)
    )


def _classify_responses(responses_df: DataFrame, page_size: int) -> DataFrame:
    parsed_df = parse_pages(responses_df, ["id"])
    if "planned_total" not in parsed_df.columns:
        parsed_df = parsed_df.withColumn("planned_total", col("total"))
    n_users = when(col("total").isNotNull(), size("users"))
    expected_count = least(lit(page_size), col("planned_total") - col("page_skip"))
    outcome = (
        when(n_users.isNull(), BAD_BODY)
        .when(n_users < expected_count, SHORT)
        .otherwise(OK)
    )
    return parsed_df.withColumns(
        {"outcome": coalesce("problem", outcome), "n_users": n_users}
    )
