"""Small jobs that each overwrite one derived table and return the stored result."""

import logging

from pyspark.sql import DataFrame

from tillbook.plans.sales import audits, estimates, products
from tillbook.plans.users import kpis
from tillbook.sources.pages import (
    explode_page_records,
    parse_pages,
    get_unreadable_pages,
)
from tillbook.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def publish_cube(sales: DataFrame, out: str) -> DataFrame:
    """Overwrite the ``sales_cube`` dashboard table."""
    return overwrite_table(products.sales_cube(sales), f"{out}/sales_cube")


def publish_distinct_sales(raw_df: DataFrame, out: str) -> DataFrame:
    """Overwrite ``distinct_sales`` with the deduplicated export rows."""
    return overwrite_table(audits.deduplicate_sales(raw_df), f"{out}/distinct_sales")


def publish_customer_sketches(sales: DataFrame, out: str) -> DataFrame:
    """Overwrite ``customer_sketches``, used for approximate distinct customer counts."""
    return overwrite_table(
        estimates.customer_sketches(sales), f"{out}/customer_sketches"
    )


def publish_audiences(records: DataFrame, out: str) -> DataFrame:
    """Overwrite the campaign lists in ``audiences``, partitioned by audience."""
    return overwrite_table(
        kpis.campaign_audiences(records), f"{out}/audiences", ("audience",)
    )


def publish_decoded_pages(pages: DataFrame, out: str) -> DataFrame:
    """Overwrite ``decoded_pages`` and ``unreadable_pages``, and return the parsed records."""
    decoded_df = overwrite_table(
        parse_pages(pages).drop("body"), f"{out}/decoded_pages"
    )
    report_path = f"{out}/unreadable_pages"
    if n_unreadable := overwrite_table(
        get_unreadable_pages(decoded_df), report_path
    ).count():
        log.warning(
            "%d page(s) are unreadable; they are listed in %s.",
            n_unreadable,
            report_path,
        )
    return explode_page_records(decoded_df, "page_id")
