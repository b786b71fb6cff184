"""Validate user directory extractions before loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    nullif,
    when,
)

from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ordered import scan_groups
from tillbook.sources.paged_api import EXTRACTION_KEYS
from tillbook.sources.pages import explode_page_records, parse_pages
from tillbook.sources.schemas import USER_SCHEMA
from tillbook.storage import materialize

# Fields required in every record.
REQUIRED_FIELDS = ("id", "firstName", "lastName")
# Sort keys that order a user's records from oldest to latest.
RECENCY_ORDER = ("fetched_at", "page_id", "position")

_VIOLATIONS = (
    "n_bad_pages",
    "null_ids",
    "repeated_ids",
    "null_first_names",
    "null_last_names",
)


def unpack_pages(
    pages: DataFrame, fields: Sequence[str] = tuple(USER_SCHEMA.names)
) -> DataFrame:
    """Explode pages into records with page metadata.

    A page with no records yields one row with null record fields, so a single parse supports
    both page-level and record-level checks.
    """
    metadata_cols = (*EXTRACTION_KEYS, "page_id", "fetched_at", "problem", "total")
    return explode_page_records(
        parse_pages(pages, fields), *metadata_cols, keep_pages=True
    )


def _count_violations(records: DataFrame) -> DataFrame:
    is_record = col("position").isNotNull()
    counts = {
        "n_bad_pages": F.count("problem"),
        "n_records": F.count("position"),
        "null_ids": count_if(is_record & col("id").isNull()),
        "repeated_ids": (F.count("id") > 1).cast("int"),
        "null_first_names": count_if(is_record & col("firstName").isNull()),
        "null_last_names": count_if(is_record & col("lastName").isNull()),
    }
    # Use -1 for a missing page total so that it never matches the record count.
    reported_total = coalesce("total", lit(-1))
    counts_by_id = records.groupBy(*EXTRACTION_KEYS, "id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min(reported_total).alias("least_total"),
        F.max(reported_total).alias("greatest_total"),
    )
    record_count = F.sum("n_records")
    is_complete = (F.min("least_total") == record_count) & (
        F.max("greatest_total") == record_count
    )
    return counts_by_id.groupBy(*EXTRACTION_KEYS).agg(
        *(F.sum(name).alias(name) for name in counts), is_complete.alias("complete")
    )


def check_extractions(records: DataFrame) -> DataFrame:
    """Count unreadable pages, null or duplicate IDs, and null names in each extraction."""
    return (
        _count_violations(records)
        .drop("complete")
        .withColumn("passed", greatest(*_VIOLATIONS) == 0)
    )


def validate_extractions(records: DataFrame) -> DataFrame:
    """Return each extraction with its rejection reasons in ``refusal`` (null if valid).

    A valid extraction passes :func:`check_extractions` and has a record count that matches the
    total reported by each of its pages.
    """
    errors = [when(col(name) > 0, name.removeprefix("n_")) for name in _VIOLATIONS]
    errors.append(when(~col("complete"), "count_differs_from_total"))
    rejection_reasons = nullif(concat_ws(",", *errors), lit(""))
    return _count_violations(records).select(
        *EXTRACTION_KEYS, "n_records", rejection_reasons.alias("refusal")
    )


def _valid_extractions(validation_results: DataFrame) -> DataFrame:
    return validation_results.filter(col("refusal").isNull()).select(*EXTRACTION_KEYS)


def latest_valid_extractions(validation_results: DataFrame) -> DataFrame:
    """Return each source's latest extraction that passes :func:`validate_extractions`."""
    return (
        _valid_extractions(validation_results)
        .groupBy("source_id")
        .agg(F.max("extraction_id").alias("extraction_id"))
    )


def preview_load(records: DataFrame) -> DataFrame:
    """Return validation results, with ``supplies`` flagging the extraction to load per source."""
    validation_results = materialize(validate_extractions(records), "verdicts")
    latest_valid = latest_valid_extractions(validation_results).withColumn(
        "supplies", lit(True)
    )
    return validation_results.join(latest_valid, list(EXTRACTION_KEYS), "left").fillna(
        {"supplies": False}
    )


def directory_turnover(records: DataFrame) -> DataFrame:
    """Count users added, removed and retained between consecutive valid extractions.

    A load overwrites a source's users, so this previews how many it would delete.
    """
    records = materialize(records, "records")
    valid_extractions = _valid_extractions(validate_extractions(records))
    extraction_id = col("extraction_id")
    extraction_pairs = (
        scan_groups(
            valid_extractions,
            ["source_id"],
            ["extraction_id"],
            previous={"earlier": "extraction_id"},
        )
        .select("source_id", "earlier", extraction_id.alias("later"))
        .dropna()
        .withColumn("extraction_id", explode(array("earlier", "later")))
    )
    in_previous = col("was")
    in_current = col("is_now")
    has_id = col("id").isNotNull()
    return (
        records.join(broadcast_if_small(extraction_pairs), list(EXTRACTION_KEYS))
        .groupBy("source_id", "earlier", "later", "id")
        .agg(
            bool_or(has_id & (extraction_id == col("earlier"))).alias("was"),
            bool_or(has_id & (extraction_id == col("later"))).alias("is_now"),
        )
        .groupBy("source_id", "later", "earlier")
        .agg(
            count_if(in_current & ~in_previous).alias("n_joined"),
            count_if(in_previous & ~in_current).alias("n_left"),
            count_if(in_previous & in_current).alias("n_stayed"),
        )
        .withColumnsRenamed(
            {"later": "extraction_id", "earlier": "previous_extraction_id"}
        )
    )
