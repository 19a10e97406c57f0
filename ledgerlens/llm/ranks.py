"""Row numbers within groups of any size, and samples of a fixed size, without gathering more than that in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Ids from here on stand for rows without an id.
NO_ID = 1 << 62


def id_or_stand_in(row_id: Column, *content: str) -> Column:
    """An id, or for a null one a number from the row's content that is larger than any id."""
    return F.coalesce(row_id, F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64(*content), 2))


def without_stand_in(row_id: Column) -> Column:
    """The id again: null for a stand-in."""
    return F.when(row_id < NO_ID, row_id)


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """The ``size`` rows with the smallest hashes of their key, or all rows if there are fewer.

    Rows are first cut to the share of the hash range that holds about half as
    many again.  Tasks therefore send on that many rows in all, not ``size`` each.
    """
    hashed = rows.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(key), 1))
    share = (1.5 * size + 100) / max(rows.count(), 1)
    if share < 1:
        hashed = hashed.filter(F.col("_hash") < int(share * 2**63))
    return hashed.orderBy("_hash").limit(size).drop("_hash")


def rank_within(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, in an order drawn from the hash of ``order``.

    The hash range is cut into buckets; rows are numbered inside the bucket
    and shifted by the sizes of the group's earlier buckets.  The numbers do
    not depend on the number of buckets.  ``rows`` is read twice and must give
    the same rows each time.  Keys must not be null.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = rows.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(*order), 1))
    hashed = hashed.withColumn("_bucket", F.shiftright(F.shiftright("_hash", 31) * F.lit(buckets), 32))
    sizes = hashed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy("_hash", *order))
    return (
        hashed.withColumn("_inside", inside)
        .join(before, [*keys, "_bucket"])
        .withColumn(name, F.col("_before") + F.col("_inside") - 1)
        .drop("_hash", "_bucket", "_inside", "_before")
    )
