"""Row numbers within groups that stay balanced when one group is huge.

A window ``row_number() over (partition by g order by o)`` sends every row
of a group to one task.  Here rows are range-partitioned on (g, o), so a
large group spans many tasks; each task numbers its rows locally, the
per-(task, group) counts (at most one row per task and group boundary) are
turned into running offsets, and offset plus local number gives the global
row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoforge.session import ensure_checkpoint_dir


def ordered_row_numbers(df: DataFrame, group: list[str], order: list[str], name: str = "row_number",
                        partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group in ``order``.

    ``group + order`` must identify a row uniquely, so the numbering is deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = group + order
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint()
    pieces = placed.groupBy("_pid", *group).agg(F.count("*").alias("_cnt"), F.min("_mid").alias("_first"))
    w = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = pieces.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    j = placed.join(offsets.select("_pid", *group, "_off", "_first"), ["_pid", *group])
    return j.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint")).drop(
        "_pid", "_mid", "_off", "_first"
    )


def next_in_order(df: DataFrame, group: list[str], order: list[str], values: list[str], prefix: str = "next_",
                  descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``<prefix><value>``: the values of the next row of the same group in ``order``.

    Equivalent to ``lead(value) over (partition by group order by order)``
    (or ``lag`` with ``descending=True``), without sending a whole group to
    one task: rows are range-partitioned on (group, order), each task's piece
    of a group takes its neighbours with a window over (task, group), and the
    last row of every piece is completed from the first row of the next piece
    of the same group.  ``group + order`` must identify a row uniquely.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    placed = df.repartitionByRange(n, *[F.col(g) for g in group], *sort).withColumn(
        "_pid", F.spark_partition_id()
    ).checkpoint()
    w = Window.partitionBy("_pid", *group).orderBy(*sort)
    within = placed.select(
        "*", *[F.lead(v).over(w).alias(prefix + v) for v in values], F.lead(F.lit(1)).over(w).isNull().alias("_last")
    )
    pick = F.max_by if descending else F.min_by
    firsts = placed.groupBy("_pid", *group).agg(pick(F.struct(*values), F.struct(*order)).alias("_f"))
    pieces = firsts.select("_pid", *group, F.lead("_f").over(Window.partitionBy(*group).orderBy("_pid")).alias("_nf"))
    tail = within.filter("_last").drop(*[prefix + v for v in values]).join(pieces, ["_pid", *group], "left")
    tail = tail.select("*", *[F.col("_nf")[v].alias(prefix + v) for v in values])
    cols = df.columns + [prefix + v for v in values]
    return within.filter(~F.col("_last")).select(*cols).unionByName(tail.select(*cols))


def last_before(df: DataFrame, group: list[str], order: list[str], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the last value of ``value`` that isn't null among the earlier rows of the same group.

    Equivalent to ``last(value, ignoreNulls)`` over the rows before, without sending a whole group to
    one task: the pieces of a group that several tasks hold pass on their last values.
    ``group + order`` must identify a row uniquely.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn(name, F.last(value, ignorenulls=True).over(earlier))
    # Only the first group of a task can have begun in another one.
    begun = placed.groupBy("_pid").agg(F.min(F.struct(*group)).alias("_group")).select("_pid", "_group.*")
    ends = placed.where(F.col(value).isNotNull()).groupBy("_pid", *group).agg(F.max(F.struct(*order, value)).alias("_end"))
    ends = ends.select(F.col("_pid").alias("_from"), *group, F.col(f"_end.{value}").alias("_value"))
    carried = begun.join(ends, group).where("_from < _pid").groupBy("_pid", *group).agg(F.max_by("_value", "_from").alias("_carried"))
    joined = within.join(F.broadcast(carried), ["_pid", *group], "left")
    return joined.withColumn(name, F.coalesce(name, "_carried")).select(*df.columns, name)
