"""Split very large CSV files into chunks, each with a header, that can be parsed in parallel.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside a quoted field. This module reads the files as plain text and computes each
block's quote state transition. Applying those transitions in order identifies exactly which blocks
start on a record boundary, and the files are split there.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    last,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    when,
    zeroifnull,
)

from tillbook.operators.joins import broadcast_if_small
from tillbook.storage import materialize, create_scratch_folder

FILE_LIMIT_SETTING = "spark.tillbook.csvFileLimitBytes"
_DEFAULT_FILE_LIMIT = 2**30

_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf"^(?:{_COMPLETE_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z"
)


def get_file_size_limit(spark: SparkSession) -> int:
    """Return the maximum file size, in bytes, that a single task should parse."""
    return int(spark.conf.get(FILE_LIMIT_SETTING, str(_DEFAULT_FILE_LIMIT)))


def split_csv_files(
    spark: SparkSession, paths: Sequence[str], root: str | None = None
) -> str:
    """Split CSV files into chunks numbered in row order and return their scratch directory.

    Each chunk repeats its file's header. Partition directories such as ``run_date=...`` between
    ``root`` and the files are preserved.
    """
    reader = spark.read.option("basePath", root) if root else spark.read
    text_df = reader.text(list(paths), lineSep="\n")
    partition_columns = text_df.columns[1:]
    numbered_df = text_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_line"),
        col("value").isin("", "\r").alias("_blank"),
        *_quote_state_transitions(col("value")),
    )
    # Blocks and line numbers depend on cluster size, so materialize them to keep them stable.
    lines_df = materialize(numbered_df, "lines")
    blocks_df = broadcast_if_small(_assign_chunks(lines_df))
    num_chunks = blocks_df.agg(zeroifnull(F.max("_piece")) + 1).first()[0]

    is_header = col("_line") == col("_header_line")
    chunk_ids = when(is_header, sequence("_piece", "_last_piece")).otherwise(
        array("_piece")
    )
    output_dir = f"{create_scratch_folder(spark, 'pieces')}/files"
    (
        lines_df.join(blocks_df, ["_file", "_block"])
        .select(
            "value",
            *partition_columns,
            "_block",
            "_line",
            explode(chunk_ids).alias("_piece"),
        )
        .repartitionById(num_chunks, "_piece")
        .sortWithinPartitions(*partition_columns, "_block", "_line")
        .select("value", *partition_columns)
        .write.partitionBy(partition_columns)
        .text(output_dir)
    )
    return output_dir


def file_sort_keys(path_column: str = "_file") -> list[Column]:
    """Return sort keys that order files by path length and then path, so 9 sorts before 10."""
    return [length(path_column), col(path_column)]


def _quote_state_transitions(line: Column) -> list[Column]:
    """Return whether the line ends inside quotes for each starting state: outside and inside."""
    has_quote = line.contains('"')
    return [
        (has_quote & line.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("_from_outside"),
        (~has_quote | concat(lit('"'), line).rlike(_ENDS_IN_QUOTES_PATTERN)).alias(
            "_from_inside"
        ),
    ]


def _aggregate_block_transitions(lines_df: DataFrame) -> DataFrame:
    """Aggregate the quote state transitions of each block that contains quotes.

    The state is odd inside quotes and even outside. A line preserves the state, toggles it, or
    resets it to a fixed value. ``flips`` counts the toggles. ``settled`` is the state after the
    last reset, minus the number of toggles before it.
    """
    toggle = expr("int(_from_outside AND NOT _from_inside)")
    reset_state = expr("if(_from_outside = _from_inside, int(_from_outside), NULL)")
    running_window = Window.partitionBy("_file", "_block").orderBy("_line")
    return (
        lines_df.filter("_from_outside OR NOT _from_inside")
        .withColumn("settled", reset_state - F.sum(toggle).over(running_window))
        .groupBy("_file", "_block")
        .agg(
            F.sum(toggle).alias("flips"),
            expr(
                "max_by(settled, _line) FILTER (WHERE settled IS NOT NULL) AS settled"
            ),
        )
    )


def _assign_chunks(lines_df: DataFrame) -> DataFrame:
    """Assign each block a chunk ID; a block starting inside quotes shares the previous block's."""
    file_window = Window.partitionBy("_file")
    preceding_window = file_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_reset = last(col("settled") - col("flips_before"), ignorenulls=True).over(
        preceding_window
    )
    chunk_id = (
        count_if("starts_row").over(Window.orderBy(*file_sort_keys(), "_block")) - 1
    )
    return (
        lines_df.groupBy("_file", "_block")
        .agg(F.min(when(~col("_blank"), col("_line"))).alias("first_line"))
        .join(_aggregate_block_transitions(lines_df), ["_file", "_block"], "left")
        .withColumn("flips_before", zeroifnull(F.sum("flips").over(preceding_window)))
        .withColumn(
            "starts_row", (zeroifnull(last_reset) + col("flips_before")) % 2 == 0
        )
        .withColumn("_piece", chunk_id.cast("int"))
        .select(
            "_file",
            "_block",
            "_piece",
            F.max("_piece").over(file_window).alias("_last_piece"),
            min_by("first_line", "_block").over(file_window).alias("_header_line"),
        )
    )
