"""Distributed 1-based positions in a total order.

``row_number()`` over a window without ``partitionBy`` pulls every row into a
single task.  ``ranked`` instead sorts with a range shuffle, numbers the rows
inside each sorted partition, and adds the number of rows in all earlier
partitions - the way ``zipWithIndex`` works, but on the JVM.  The only
gathered data is one count per partition.

The sorted, numbered rows are checkpointed to the shared folder first, so the
partition numbers and counts come from the same materialised data even when
a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.session import shared_dir

_PID = "_hl_part"
_MID = "_hl_mono"
_OFF = "_hl_offset"


def ranked(df: DataFrame, order: list, name: str = "rank", dtype: str = "int") -> DataFrame:
    """Add column ``name`` numbering rows from 1 in ``order``.

    ``order`` must be total over the distinguishing columns; rows that tie on
    every order column take consecutive numbers in any order.
    """
    shared_dir(df.sparkSession)
    staged = (df.orderBy(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per partition: a size bound of the partition count.
    sizes = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_hl_n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(F.sum("_hl_n").over(
            Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias(_OFF))
    position = (F.col(_OFF) + (F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)) + 1)
    out = (staged.join(F.broadcast(offsets), _PID)
           .withColumn(name, position.cast(dtype))
           .drop(_PID, _MID, _OFF))
    return out.select(name, *[c for c in df.columns])


def ranked_small(df: DataFrame, order: list, name: str = "rank", dtype: str = "int") -> DataFrame:
    """Number the rows of a result already cut to a few rows (a top-k)."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast(dtype).alias(name), *df.columns)


def positions_within(df: DataFrame, group: list, order: list, name: str = "position",
                     dtype: str = "int") -> DataFrame:
    """Number rows from 1 inside each group, without holding a group in one task.

    The global position in (group, order) minus the position of the group's
    first row gives the position inside the group, so a group holding a third
    of all rows is still split over many tasks.
    """
    numbered = ranked(df, [F.col(g).asc_nulls_first() for g in group] + list(order),
                      name="_hl_global", dtype="long")
    keys = [f"_hl_key{i}" for i in range(len(group))]
    firsts = numbered.groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(
        F.min("_hl_global").alias("_hl_first"))
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    out = numbered.join(firsts, cond)
    return out.select(*group, (F.col("_hl_global") - F.col("_hl_first") + 1).cast(dtype).alias(name),
                      *[c for c in df.columns if c not in group])
