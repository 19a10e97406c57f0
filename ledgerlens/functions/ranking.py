"""Dense 1-based row numbers in a global sort order, without one big task.

``row_number()`` over a window with no partition moves every row into one
task.  Instead the rows are range-partitioned and sorted, each row takes its
partition id and position, the result is checkpointed to the session's
reliable checkpoint folder (which fixes the partitioning, so the counts and
positions cannot come from different evaluations even if an executor is
lost), and a per-partition offset table - one row per partition and group, so its
size is bounded by their counts - is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.paths import require_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no", within: tuple[str, ...] = ()) -> DataFrame:
    """Number the rows in an order, from 1 for each value of the ``within`` columns (none of them null)."""
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    order = [*(F.col(c).asc() for c in within), *order]
    # no fixed count: adaptive execution may merge neighbouring ranges, which keeps them in order
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    fixed = numbered.checkpoint(eager=True)
    bounds = fixed.groupBy("_part", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = bounds.select(
        "_part", *within, "_first",
        (F.sum("_n").over(Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        fixed.join(F.broadcast(offsets), ["_part", *within])
        .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_pos", "_first", "_before")
    )
