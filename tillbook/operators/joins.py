"""Lookup joins: broadcast when the lookup's measured size allows, otherwise salted for skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook import storage
from tillbook.functions.columns import all_not_null, quoted, unique_column_name

BROADCAST_LIMIT_SETTING = "spark.tillbook.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
# Disable compression and dictionary encoding so the on-disk size approximates the in-memory size.
_PLAIN_PARQUET = {"compression": "none", "parquet.enable.dictionary": "false"}
# Maximum number of keys to salt. Any key beyond this limit holds under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 256


class Lookup:
    """A lookup table that is materialized and sized once for use in one or more joins.

    Spark cannot estimate the size of an aggregate, and by the time adaptive query execution has
    measured it, the large side has already been shuffled.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        path = f"{storage.create_scratch_folder(spark, 'lookup')}/rows"
        self.rows = storage.write_and_reread(rows, path, **_PLAIN_PARQUET)
        limit_bytes = int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
        )
        self.is_small = storage.size_in_bytes(spark, path) <= limit_bytes

    def join_to(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup, by broadcast if it is small, else by :func:`salted_join`."""
        if self.is_small:
            return rows.join(broadcast(self.rows), list(on), how)
        return salted_join(rows, self.rows, on, how)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and add a broadcast hint if it is small enough.

    Above the limit the join is a regular shuffle join; use :class:`Lookup` if keys may be skewed.
    """
    lookup = Lookup(lookup_df)
    return broadcast(lookup.rows) if lookup.is_small else lookup.rows


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot and null join keys to spread their rows across tasks.

    The keys of ``rows`` are counted first, so ``rows`` is computed twice. Lookup rows with a hot
    key are replicated once per salt value. ``how`` must be an inner join or any type of left join.
    """
    salt_col = unique_column_name("salt", rows, lookup_df)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = (
        rows.groupBy(*on)
        .agg(ceil(count("*") / _ROWS_PER_SALT).alias(salt_col))
        .filter(col(salt_col) > 1)
        .orderBy(desc(salt_col))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys_df = broadcast(storage.materialize(hot_keys_df, "hot-keys"))
    num_salts = least(coalesce(salt_col, lit(1)), lit(num_partitions))
    # Derive the salt from the row's values so it is deterministic across task retries.
    row_hash = xxhash64(
        *(quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    num_buckets = when(all_not_null(*on), num_salts).otherwise(num_partitions)
    salted_df = rows.join(hot_keys_df, list(on), "left").withColumn(
        salt_col, pmod(row_hash, num_buckets)
    )
    replicated_df = lookup_df.join(hot_keys_df, list(on), "left")
    replicated_df = replicated_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)
