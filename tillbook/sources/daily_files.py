"""Read and write CSV files partitioned as ``<root>/run_date=YYYY-MM-DD/``, with per-file headers.

Spark's CSV reader assumes the same column order for all files, so executors read the headers first
and files that share a header are scanned together, across dates. A large partition may contain
several files, which are treated as one file ordered by name length and then by name.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, create_map, lit, regexp_extract
from pyspark.sql.types import ArrayType, BooleanType, MapType

from tillbook import storage
from tillbook.functions.columns import quoted
from tillbook.sources.csv_files import (
    Header,
    create_csv_writer,
    has_surplus_fields,
    normalize_path,
    read_fields,
    read_headers,
)
from tillbook.sources.large_csv import split_csv_files, get_file_size_limit
from tillbook.sources.schemas import DATE, LONG, PAYMENT_COLUMNS, TEXT, build_schema
from tillbook.sources.tables import create_local_dataframe

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DAILY_FILE_PATTERN = re.compile(r"/run_date=(\d{4}-\d\d-\d\d)/[^/_.][^/]*$")
# row_id = days since the Unix epoch * ROWS_PER_DAY + row number within the day.
ROWS_PER_DAY = 10**12


@dataclass(frozen=True)
class DailyFile:
    """Metadata for a daily file. An empty file's header has no column names."""

    path: str
    run_date: date
    size: int
    header: Header


def list_daily_files(
    spark: SparkSession,
    root: str,
    run_dates: Collection[date] | None = None,
    known: Mapping[date, Header] | None = None,
) -> list[DailyFile]:
    """List the non-hidden files for ``run_dates`` (default: all dates) in processing order.

    Files are not opened for dates that already have a header in ``known``.
    """
    if run_dates is not None and not run_dates:
        return []
    date_glob = "*" if run_dates is None else "{" + ",".join(map(str, run_dates)) + "}"
    file_sizes, known = (
        storage.glob(spark, f"{root}/run_date={date_glob}/*"),
        known or {},
    )
    sorted_files = sorted(
        (_parse_run_date(path), len(path), path)
        for path in filter(_parse_run_date, file_sizes)
    )
    headers = read_headers(
        spark, [path for day, _, path in sorted_files if day not in known]
    )
    return [
        DailyFile(
            path,
            day,
            file_sizes[path],
            known.get(day) or headers.get(normalize_path(path), Header()),
        )
        for day, _, path in sorted_files
    ]


def list_days(spark: SparkSession, root: str) -> set[date]:
    """Return the dates that have a partition directory, without listing its contents."""
    partition_dirs = storage.glob(spark, f"{root}/run_date=*")
    return {
        _parse_run_date(f"{partition_dir}/any") for partition_dir in partition_dirs
    } - {None}


def get_common_headers(spark: SparkSession, files: Sequence[DailyFile]) -> DataFrame:
    """Return the column names shared by all files of each run date, ignoring empty files."""
    headers_by_date: dict[date, list[set[str]]] = {file.run_date: [] for file in files}
    for file in files:
        if file.header.names:
            headers_by_date[file.run_date].append(set(file.header.names))
    common_headers = [
        (day, sorted(set.intersection(*names or [set()])))
        for day, names in headers_by_date.items()
    ]
    return create_local_dataframe(
        spark, common_headers, build_schema(run_date=DATE, header=ArrayType(TEXT))
    )


def stream_file_arrivals(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``run_date`` of each new file without opening it."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    run_date = regexp_extract("path", _DAILY_FILE_PATTERN.pattern, 1).try_cast(DATE)
    return (
        reader.load(f"{root}/run_date=*/*").select(run_date.alias("run_date")).dropna()
    )


def read_daily_files(
    spark: SparkSession, files: Sequence[DailyFile], columns: Sequence[str]
) -> DataFrame:
    """Read ``run_date``, ``columns`` as strings, and all remaining columns as an ``extra`` map.

    Columns missing from a file are null. ``surplus`` flags rows with more fields than the header,
    and ``_file`` and ``_row`` identify each row's source file and order.
    """
    paths_by_header = defaultdict(list)
    for file in files:
        if file.header.names:
            paths_by_header[file.header].append(file.path)
    if not paths_by_header:
        fields = dict.fromkeys(columns, TEXT) | {"extra": MapType(TEXT, TEXT)}
        schema = build_schema(
            run_date=DATE, **fields, surplus=BooleanType(), _file=TEXT, _row=LONG
        )
        return create_local_dataframe(spark, [], schema)
    scans = (
        _scan_csv_files(spark, paths, header, columns)
        for header, paths in paths_by_header.items()
    )
    return reduce(DataFrame.union, scans)


def read_payments_csv(
    spark: SparkSession, files: Sequence[DailyFile]
) -> tuple[DataFrame, DataFrame]:
    """Parse payment files once and return their rows and daily stats (``count``, ``surplus``).

    Each row gets a deterministic ``row_id`` that increases in file order and does not depend on
    which other dates are read.
    """
    files = [chunk for file in files for chunk in _split_if_oversized(spark, file)]
    payments_df = storage.materialize(
        read_daily_files(spark, files, PAYMENT_COLUMNS), "payments"
    )
    file_stats_df = payments_df.groupBy("_file").agg(
        F.count("*"), F.max("_row"), bool_or("surplus")
    )
    stats_by_path = {
        normalize_path(unquote(stats[0])): stats for stats in file_stats_df.collect()
    }

    row_counts, dates_with_surplus, offsets = Counter(), set(), []
    for file in files:
        if stats := stats_by_path.get(normalize_path(file.path)):
            uri, count, last_row, has_surplus = stats
            row_counts[file.run_date] += count
            dates_with_surplus |= {file.run_date} if has_surplus else set()
            base_row_id = (file.run_date - date(1970, 1, 1)).days * ROWS_PER_DAY
            offsets.append((uri, base_row_id + row_counts[file.run_date] - last_row))

    joined_df = payments_df.join(
        create_local_dataframe(spark, offsets, build_schema(_file=TEXT, _shift=LONG)),
        "_file",
    )
    columns = (
        "_row + _shift AS row_id",
        "run_date",
        *PAYMENT_COLUMNS,
        "extra",
        "surplus",
    )
    daily_stats = [
        (day, count, day in dates_with_surplus) for day, count in row_counts.items()
    ]
    stats_schema = build_schema(run_date=DATE, count=LONG, surplus=BooleanType())
    return joined_df.selectExpr(*columns), create_local_dataframe(
        spark, daily_stats, stats_schema
    )


def write_daily_files(df: DataFrame, root: str) -> None:
    """Write CSV files with headers, overwriting only the ``run_date`` partitions in ``df``."""
    writer = (
        create_csv_writer(df)
        .partitionBy("run_date")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.csv(root, mode="overwrite")


def deduplicate_column_names(
    names: Sequence[str], taken: Collection[str] = ()
) -> list[str]:
    """Append underscores to names that collide with earlier or ``taken`` names, ignoring case."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        while not name or name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def _split_if_oversized(spark: SparkSession, file: DailyFile) -> list[DailyFile]:
    """Split the file into chunks if it is too large for one task; otherwise return it as is."""
    if file.size <= get_file_size_limit(spark):
        return [file]
    chunk_dir = split_csv_files(spark, [file.path], root=file.path.rsplit("/", 2)[0])
    return list_daily_files(spark, chunk_dir, known={file.run_date: file.header})


def _parse_run_date(path: str) -> date | None:
    """Return a file's partition date, or ``None`` if the file is hidden or has no valid date."""
    match = _DAILY_FILE_PATTERN.search(path)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def _scan_csv_files(
    spark: SparkSession, paths: list[str], header: Header, columns: Sequence[str]
) -> DataFrame:
    column_map = {name: f"_c{index}" for index, name in enumerate(header.names)}
    extra_exprs = [
        expr
        for name in column_map
        if name not in columns
        for expr in (lit(name), col(column_map[name]))
    ]
    return (
        read_fields(spark, paths, header)
        .withColumns(
            {
                "extra": create_map(*extra_exprs),
                "surplus": has_surplus_fields(len(column_map)),
            }
        )
        .selectExpr(
            "date(right(substring_index(substring_index(_file, '/', -2), '/', 1), 10)) AS run_date",
            *(
                f"string({column_map.get(name, 'NULL')}) AS {quoted(name)}"
                for name in columns
            ),
            "CAST(extra AS map<string, string>) AS extra",
            "surplus",
            "_file",
            "monotonically_increasing_id() AS _row",
        )
    )
