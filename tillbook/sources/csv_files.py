"""Shared CSV dialect and readers for the sales and targets exports."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_count,
    regexp_replace,
    rint,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillbook.functions.dates import normalize_to_iso
from tillbook.functions.numbers import parse_number
from tillbook.functions.text import MISSING_MARKERS
from tillbook.operators.cleaning import nullify_markers
from tillbook.operators.projection import compute_all_once, conform_columns
from tillbook.operators.validation import RejectedInput, missing_columns, require_parsed
from tillbook.session import defaulting, with_settings
from tillbook.sources.large_csv import split_csv_files, get_file_size_limit
from tillbook.sources.schemas import (
    DOUBLE,
    SALES_EXPORT_SCHEMA,
    TARGETS_SCHEMA,
    TEXT,
    build_schema,
)
from tillbook.storage import get_java_class

BYTE_ORDER_MARK = "\ufeff"
# When included in a schema, holds the raw text of rows whose field count differs from the header.
CORRUPT_RECORD_COLUMN = "_misfit"
_MAX_HEADER_LENGTH = 2**20
# These settings stop Spark from splitting a file or packing several files into one task.
_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

# Sales export headers. Column names are the lowercased headers with spaces replaced by "_".
SALES_HEADERS = (
    "ID venda",
    "Data",
    "Canal",
    "Tipo_pagamento",
    "Estado",
    "Cidade",
    "Produto",
    "Quantidade",
    "Valor_Unitario",
    "Custo_Unitario",
    "Categoria_Produto",
    "ID_Parceiro",
    "ID_Cliente",
    "Genero_Cliente",
    "Data_Nascimento_Cliente",
    "Feedback_Cliente",
    "Status_Entrega",
    "Cupom_Utilizado",
    "Flag_Primeira_Compra",
)
SALES_RENAMES = {header: header.lower().replace(" ", "_") for header in SALES_HEADERS}


@dataclass(frozen=True)
class ExportFormat:
    """Format options for the sales export.

    ``date_format`` is a Spark pattern accepted in addition to ISO dates. Set ``line_breaks=False``
    only if there are no multiline fields; very large files then do not need to be split first.
    """

    date_format: str | None = None
    line_breaks: bool = True
    markers: Sequence[str] = MISSING_MARKERS


DEFAULT_FORMAT = ExportFormat()


@dataclass(frozen=True)
class Header:
    """A CSV header's column names, with flags for a CRLF ending and leading blank lines."""

    names: tuple[str, ...] = ()
    crlf: bool = False
    after_blanks: bool = False


def read_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, Header]:
    """Return each file's header (its first non-blank line), keyed by :func:`normalize_path`.

    Executors read only the first line. A file is fully scanned only if that line is blank or Spark
    packed the file after another in the same task. Files without a header are omitted.
    """
    if not paths:
        return {}
    lines_df = _read_first_block_lines(with_settings(spark, _TASK_PER_FILE), paths)
    first_lines = _first_row_per_partition(spark, lines_df).collect()
    headers = {
        _uri_to_path(uri): _parse_header(line, False)
        for uri, line in first_lines
        if line != "\r"
    }
    if (
        remaining_paths := set(map(_uri_to_path, lines_df.inputFiles()))
        - headers.keys()
    ):
        headers |= _scan_for_headers(spark, sorted(remaining_paths))
    return headers


def normalize_path(path: str) -> str:
    """Normalize a qualified path so that ``file:/`` and ``file:///`` forms compare equal."""
    return re.sub(r"^(\w+):///", r"\1:/", path)


def read_fields(
    spark: SparkSession, paths: Sequence[str], header: Header, multiline: bool = True
) -> DataFrame:
    """Read files that share a header into positional string columns.

    Returns ``_c0``, ``_c1``, ..., :data:`CORRUPT_RECORD_COLUMN` and ``_file``.

    By default, Spark converts a quoted CRLF in a CRLF file to LF. To preserve it, such files are
    read with LF as the line separator and the trailing CR is stripped from each row's last field.
    """
    fields = [f"_c{index}" for index in range(len(header.names))]
    reader = csv_reader(spark, multiline).option("recursiveFileLookup", True)
    preserve_crlf = header.crlf and multiline
    schema = build_schema(**dict.fromkeys([*fields, CORRUPT_RECORD_COLUMN], TEXT))
    with _limit_listing_parallelism(spark):
        df = reader.csv(list(paths), schema, lineSep="\n" if preserve_crlf else None)
    df = df.withColumn("_file", col("_metadata.file_path"))
    if not preserve_crlf:
        return df
    if header.after_blanks:
        # The reader treated the first blank line as the header, so filter out the real one.
        df = df.filter(~col("_c0").eqNullSafe(header.names[0]))
    last_index = coalesce(_malformed_row_delimiter_count(), lit(len(fields) - 1))
    return df.filter((last_index > 0) | ~col("_c0").eqNullSafe("\r")).withColumns(
        {
            name: when(last_index != index, col(name)).otherwise(
                nullif(regexp_replace(name, r"\r\z", ""), lit(""))
            )
            for index, name in enumerate(fields)
        }
    )


def csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    """Return a reader for UTF-8 CSV files with a header row and quotes escaped by doubling."""
    return spark.read.options(
        header=True,
        escape='"',
        multiLine=multiline,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        # Column pruning would stop the parser from detecting a wrong field count.
        columnPruning=False,
    )


def has_surplus_fields(num_columns: int) -> Column:
    """Flag rows with more than ``num_columns`` fields, e.g. due to an unquoted decimal comma.

    Their values would shift into the wrong columns. Short rows are just padded with nulls.
    """
    return zeroifnull(_malformed_row_delimiter_count()) >= num_columns


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for the :func:`csv_reader` dialect that preserves surrounding whitespace."""
    return df.write.options(
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_sales_csv(
    spark: SparkSession, path: str, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Read the sales export from a file or directory, matching columns by header name.

    Extra columns are dropped, and ``data`` remains a string column.
    """
    file_sizes = dict(
        spark.read.format("binaryFile").load(path).select("path", "length").collect()
    )
    size_limit = get_file_size_limit(spark)
    large_files = {
        file
        for file, size in file_sizes.items()
        if export_format.line_breaks and size > size_limit
    }
    chunk_dirs = [split_csv_files(spark, sorted(large_files))] if large_files else []
    paths_by_header = defaultdict(list)
    for file, header in read_headers(
        spark, [*file_sizes.keys() - large_files, *chunk_dirs]
    ).items():
        paths_by_header[header].append(file)

    def read_file_group(header: Header, paths: list[str]) -> DataFrame:
        if missing := missing_columns(header.names, SALES_HEADERS):
            raise RejectedInput(
                f"The sales export lacks the columns {', '.join(missing)}."
            )
        renames = {
            f"_c{header.names.index(name)}": new_name
            for name, new_name in SALES_RENAMES.items()
        }
        raw_df = read_fields(spark, paths, header, export_format.line_breaks)
        conformed_df = conform_columns(
            raw_df, renames, [*SALES_EXPORT_SCHEMA.names, CORRUPT_RECORD_COLUMN]
        )
        return _fail_on_surplus_fields(conformed_df, "data", len(header.names))

    scans = (
        read_file_group(*group) for group in (paths_by_header or {Header(): []}).items()
    )
    typed_df = _cast_numeric_columns(
        reduce(DataFrame.union, scans), SALES_EXPORT_SCHEMA, export_format.markers
    )
    return typed_df.withColumn(
        "data", normalize_to_iso("data", export_format.date_format)
    )


def read_targets_csv(
    spark: SparkSession, path: str, null_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read the year, month, state and target columns by position, ignoring header names."""
    raw_df = csv_reader(spark).csv(path)
    if len(raw_df.columns) != len(TARGETS_SCHEMA):
        raise RejectedInput(
            f"The targets have {len(raw_df.columns)} columns, not {len(TARGETS_SCHEMA)}."
        )
    schema = build_schema(
        **dict.fromkeys([*TARGETS_SCHEMA.names, CORRUPT_RECORD_COLUMN], TEXT)
    )
    raw_df = _fail_on_surplus_fields(
        csv_reader(spark).csv(path, schema), "ano", len(TARGETS_SCHEMA)
    )
    return _cast_numeric_columns(raw_df, TARGETS_SCHEMA, null_markers)


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Cap file listing parallelism so Spark does not launch a task per file just for its size."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return defaulting(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def _uri_to_path(uri: str) -> str:
    return normalize_path(unquote(uri))


def _read_first_block_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``file_path`` and ``line`` for the non-empty lines in each file's first block."""
    with _limit_listing_parallelism(spark):
        lines_df = spark.read.text(list(paths), lineSep="\n").filter(col("value") != "")
    return lines_df.filter("_metadata.file_block_start = 0").select(
        "_metadata.file_path", substring("value", 1, _MAX_HEADER_LENGTH).alias("line")
    )


def _first_row_per_partition(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return the first row of each partition without reading the rest.

    Spark plans a limit as a ``LocalLimit`` under a ``GlobalLimit``. The DataFrame API does not
    expose ``LocalLimit`` on its own, so it is extracted from the logical plan.
    """
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    dataset_class = get_java_class(spark, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def _scan_for_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, Header]:
    """Find headers with a full scan, as the fallback for :func:`read_headers`."""
    lines_df = _read_first_block_lines(spark, paths).withColumn(
        "number", monotonically_increasing_id()
    )
    is_blank = col("line") == "\r"
    # collect_set also makes Spark use hash-based instead of sort-based aggregation.
    headers_df = lines_df.groupBy("file_path").agg(
        min_by("line", when(~is_blank, col("number"))),
        array_contains(collect_set(is_blank), True) & min_by(is_blank, "number"),
    )
    return {
        _uri_to_path(uri): _parse_header(*header_args)
        for uri, *header_args in headers_df.collect()
        if header_args[0]
    }


def _parse_header(line: str, has_leading_blanks: bool) -> Header:
    """Parse a header line, appending underscores to duplicate names (case-sensitive)."""
    text, terminator, rest = (
        line.removeprefix(BYTE_ORDER_MARK).lstrip("\r").partition("\r")
    )
    names: list[str] = []
    for name in next(csv.reader([text]), []):
        while name in names:
            name += "_"
        names.append(name)
    return Header(tuple(names), bool(terminator and not rest), has_leading_blanks)


def _malformed_row_delimiter_count() -> Column:
    """Count the unquoted delimiters in a malformed row; null if the row matches its header."""
    return regexp_count(regexp_replace(CORRUPT_RECORD_COLUMN, '"[^"]*+"', ""), lit(","))


def _fail_on_surplus_fields(df: DataFrame, column: str, num_columns: int) -> DataFrame:
    """Make any job that reads ``column`` fail on a row with too many fields."""
    error_expr = raise_error(
        concat(lit("Too many fields in the row "), CORRUPT_RECORD_COLUMN)
    )
    validated_col = when(has_surplus_fields(num_columns), error_expr).otherwise(
        col(column)
    )
    return df.withColumn(column, validated_col).drop(CORRUPT_RECORD_COLUMN)


def _cast_numeric_columns(
    df: DataFrame, schema: StructType, null_markers: Sequence[str]
) -> DataFrame:
    """Cast numeric columns, failing the job on values that are neither numbers nor null markers."""
    numeric_columns = {}
    for field in schema:
        if field.dataType != TEXT:
            number = parse_number(field.name)
            if field.dataType != DOUBLE:
                # Spreadsheets write integers as 3.0 in columns with missing values.
                number = when(number == rint(number), number.try_cast(field.dataType))
            numeric_columns[field.name] = require_parsed(number, field.name)
    return compute_all_once(
        compute_all_once(nullify_markers(df, null_markers)).withColumns(numeric_columns)
    )
