"""User queries that run directly on a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.constraints import check_constraints
from tillbook.plans.users import extractions, flatten, identity, kpis
from tillbook.sources.tables import read_raw


def _read_unpacked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_raw(spark, data_dir, "user_pages")
    return extractions.unpack_pages(pages, extractions.REQUIRED_FIELDS)


def user_constraints_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key and not-null violations in each extraction."""
    return extractions.check_extractions(_read_unpacked_pages(spark, data_dir))


def user_extraction_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which extraction would be loaded per source, with rejection reasons for invalid ones."""
    return extractions.preview_load(_read_unpacked_pages(spark, data_dir))


def user_directory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users added, removed and retained between consecutive valid extractions per source."""
    return extractions.directory_turnover(_read_unpacked_pages(spark, data_dir))


def user_tables_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key, not-null and foreign key violations in the flattened user export."""
    tables = flatten.split_records(read_raw(spark, data_dir, "user_docs"))
    return check_constraints(tables.constraints())


def user_kpis_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four audience KPIs by home country, home state and department."""
    return kpis.kpis_by_segment(read_raw(spark, data_dir, "user_docs"))


def users_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each user's city, job title and card type."""
    return identity.change_history(read_raw(spark, data_dir, "user_pages"))


def user_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email, phone or card number."""
    return identity.duplicate_groups(read_raw(spark, data_dir, "user_docs"))
