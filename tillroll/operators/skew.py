"""Skew detection, salting and range partitioning for groups too large for one task.

Sampling affects only how work is partitioned, never the results. The sample size and all data
collected to the driver are bounded by the number of shuffle partitions.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillroll.operators.sizing import shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.tillroll.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 64

SALT = "_salt"

_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _sample(df: DataFrame) -> tuple[DataFrame, int] | None:
    """Return a sample and the number of samples per slice, or None if ``df`` fits in one slice."""
    spark = df.sparkSession
    row_count = df.count()
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    slice_rows = max(
        min_slice_rows, row_count // (SLICES_PER_PARTITION * shuffle_partitions(spark))
    )
    if row_count <= slice_rows:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    return df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice


@dataclass(frozen=True)
class Salting:
    """Salts hot join keys to distribute their rows across tasks; other keys are unaffected."""

    keys: Sequence[str]
    hot: Mapping[int, Sequence[int]]
    """Hot key hashes, grouped by their number of salts (a power of two)."""

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Sample ``df`` to detect hot keys, whose rows exceed one slice."""
        hot = defaultdict(list)
        if sampled := _sample(df.select(xxhash64(*keys).alias("hash"))):
            sample, samples_per_slice = sampled
            frequent = (
                sample.groupBy("hash").count().where(col("count") > samples_per_slice)
            )
            for key_hash, sample_count in sorted(frequent.collect()):
                hot[1 << (sample_count // samples_per_slice).bit_length()].append(
                    key_hash
                )
        return cls(keys, hot)

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, SALT] if self.hot else list(self.keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row a salt that is stable across task retries.

        The hash includes the partition id, so duplicate rows can still get different salts.
        """
        # Floating-point sums may differ when a task is retried, and maps are not hashable.
        stable_cols = [
            name
            for name, dtype in df.dtypes
            if not re.search("double|float|map<", dtype)
        ]
        salt = pmod(F.hash(*stable_cols, spark_partition_id()), self._ways())
        return df.withColumn(SALT, salt) if self.hot else df

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once per salt."""
        salts = sequence(lit(0), self._ways() - 1)
        return table.withColumn(SALT, explode(salts)) if self.hot else table

    def _ways(self) -> Column:
        key_hash = xxhash64(*self.keys)
        tiers = [
            when(key_hash.isin(*hashes), num_salts)
            for num_salts, hashes in self.hot.items()
        ]
        return coalesce(*tiers, lit(1))


def slice_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column | None:
    """Return a slice id column that range-partitions oversized groups, or None if there are none.

    The id is non-decreasing along ``order`` within a group, and null for groups that are not split.
    """
    group_hash = xxhash64(lit(0), *keys)
    sort_key = struct(group_hash.alias("_group"), *order)
    sort_keys_df = df.select(sort_key.alias("place"))
    sampled = _sample(sort_keys_df)
    if sampled is None:
        return None
    sample, samples_per_slice = sampled
    row_index = (
        row_number().over(Window.partitionBy("place._group").orderBy("place")) - 1
    )
    boundary_rows = sorted(
        sample.withColumn("before", row_index)
        .where((col("before") > 0) & (col("before") % samples_per_slice == 0))
        .select("place._group", "before", to_json("place", _EXACT_TIMES).alias("json"))
        .collect()
    )
    if not boundary_rows:
        return None
    boundaries = from_json(
        lit(f"[{','.join(row.json for row in boundary_rows)}]"),
        ArrayType(sort_keys_df.schema["place"].dataType),
        _EXACT_TIMES,
    )
    binary_search_steps = lit(
        [1 << bit for bit in reversed(range(len(boundary_rows).bit_length()))]
    )
    slice_id = aggregate(
        binary_search_steps,
        lit(0),
        lambda index, step: when(
            get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index),
    )
    return when(
        group_hash.isin(sorted({row._group for row in boundary_rows})), slice_id
    )
