"""Parse JSON pages from the user API into typed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from tillbook.functions.dates import to_utc_ntz
from tillbook.operators.projection import compute_once
from tillbook.sources.schemas import LONG, TEXT, USER_SCHEMA, build_schema

# Reason codes for unreadable pages.
MISSING = "missing"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one page per JSON file, treating all files as one extraction from a single source."""
    files_df = spark.read.text(input_dir, wholetext=True)
    return files_df.withColumn(
        "fetched_at", to_utc_ntz("_metadata.file_modification_time")
    ).selectExpr(
        "xxhash64(_metadata.file_path) AS page_id",
        "1L AS source_id",
        "1L AS extraction_id",
        "fetched_at",
        "try_cast(get_json_object(value, '$.skip') AS BIGINT) AS page_skip",
        "200 AS http_status",
        "value AS body",
    )


def _prune_schema(schema: StructType, field_paths: Sequence[str]) -> StructType:
    """Prune a nested schema to the given dot-separated field paths."""
    fields = {}
    for field in schema:
        child_paths = [
            path.split(".", 1)[1]
            for path in field_paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in field_paths:
            fields[field.name] = field.dataType
        elif child_paths:
            fields[field.name] = _prune_schema(field.dataType, child_paths)
    return build_schema(**fields)


def parse_pages(
    pages_df: DataFrame, fields: Sequence[str] = tuple(USER_SCHEMA.names)
) -> DataFrame:
    """Parse each page into ``users`` and ``total``, setting ``problem`` if it is unreadable.

    A page is readable if its status is 200 and its body is valid JSON with a ``users`` array. A
    truncated body yields no records, while a value of the wrong type just becomes null.
    Spark does not prune ``from_json`` schemas when options are set, so pass the needed ``fields``.
    """
    page_schema = build_schema(
        users=ArrayType(_prune_schema(USER_SCHEMA, fields)),
        total=VariantType(),
        seal=LONG,
    )
    # The parser ignores content after the first JSON value, so require the body to be the only
    # element between two sentinels. They contain the body's own hash, so it cannot spoof them.
    body_hash = xxhash64("body")
    sentinel = concat(lit('{"seal":'), body_hash.cast(TEXT), lit("}"))
    elements = concat(sentinel, lit(","), "body", lit(","), sentinel)
    envelope = concat(lit('{"parts":['), elements, lit("]}"))
    json_input = when(col("http_status") == 200, envelope)
    envelope_schema = build_schema(parts=ArrayType(page_schema), flawed=TEXT)
    parsed_df = compute_once(
        pages_df, "_parsed", from_json(json_input, envelope_schema, _JSON_OPTIONS)
    )

    start_sentinel, body, end_sentinel = (
        get("_parsed.parts", index) for index in range(3)
    )
    sentinels_match = (start_sentinel["seal"] == body_hash) & (
        end_sentinel["seal"] == body_hash
    )
    # Only pages flagged as corrupt are reparsed, to distinguish syntax errors from type mismatches.
    is_valid_json = (
        col("_parsed.flawed").isNull() | try_parse_json(envelope).isNotNull()
    )
    users, total = body["users"], body["total"]
    problem = (
        when(col("http_status").isNull(), MISSING)
        .when(col("http_status") != 200, HTTP_ERROR)
        .when(sentinels_match & users.isNotNull() & is_valid_json, None)
        .otherwise(BAD_BODY)
    )
    is_readable = col("problem").isNull()
    has_valid_total = is_readable & (schema_of_variant(total) == "BIGINT")
    return (
        parsed_df.withColumn("problem", problem)
        .withColumn("users", when(is_readable, users))
        .withColumn("total", when(has_valid_total, total.cast("long")))
        .drop("_parsed")
    )


def explode_page_records(
    parsed_df: DataFrame, *page_columns: str, keep_pages: bool = False
) -> DataFrame:
    """Return one row per record, with ``page_columns``, a zero-based ``position`` and its fields.

    With ``keep_pages``, a page with no records is kept as one row with a null ``position``.
    """
    explode = posexplode_outer if keep_pages else posexplode
    records_df = parsed_df.select(
        *page_columns, explode("users").alias("position", "record")
    )
    return records_df.select(*page_columns, "position", "record.*")


def decode_pages(
    pages_df: DataFrame,
    *page_columns: str,
    fields: Sequence[str] = tuple(USER_SCHEMA.names),
) -> DataFrame:
    """Return the records of all readable pages, keeping duplicate pages and duplicate/null IDs."""
    return explode_page_records(parse_pages(pages_df, fields), *page_columns)


def get_unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the unreadable pages with their reason codes."""
    return parsed_df.filter(col("problem").isNotNull()).select(
        "page_id", "source_id", "extraction_id", "page_skip", "http_status", "problem"
    )
