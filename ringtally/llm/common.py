"""Steps shared by the corpus operators: written intermediate tables and joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.session import new_run_dir

#: At most this many groups are ever broadcast as hot: each holds over 1 / MOST_HOT of all rows.
MOST_HOT = 10_000


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work root and read it back.

    Later stages start from the files, so a lost executor costs no recomputation.
    """
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join ``rows`` to ``groups`` (one row per key, ``size`` rows in each).

    Groups above a ten-thousandth of all rows number fewer than ``MOST_HOT``;
    they meet their rows by broadcast. All others are joined by a shuffle, in
    which no key is large. Both inputs should be written tables, as they are
    read twice. Keys must not be null.
    """
    least = max(1000, rows.count() // MOST_HOT)
    hot = F.broadcast(groups.filter(F.col(size) > least))
    return (rows.join(hot, keys, "inner")
            .unionByName(rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
                         .join(groups.filter(F.col(size) <= least), keys, "left")))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` names it, also for each item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
