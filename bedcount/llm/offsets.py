"""Running totals over a whole table in two passes.

Tasks count within their own partition and store the count with each row.  One
total per partition then gives every partition its place, so no row has to pass
through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def partition_offsets(stored: DataFrame, part: str, size: str) -> DataFrame:
    """``part`` and ``before``: the sum of ``size`` over all partitions with a smaller number.

    The window runs over one row per partition of the stored table.
    """
    totals = stored.groupBy(part).agg(F.sum(size).alias("total"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
