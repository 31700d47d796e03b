"""How rows are dealt to tasks before they are combined."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Lines whose groups, ten or so for each line, fit in the memory of a task.
LINES_PER_TASK = 100_000


def whole_orders(rows: DataFrame, fact: DataFrame) -> DataFrame:
    """``rows``, one for each row of ``fact`` at most, with each order in one task and more tasks for more rows.

    Whatever is grouped by order and other columns afterwards needs no shuffle and no spill.  Join the
    dimensions first: a join by another key would scatter the orders again.
    """
    spark = rows.sparkSession
    return rows.repartition(max(spark.sparkContext.defaultParallelism, -(-fact.count() // LINES_PER_TASK)), "order_id")
