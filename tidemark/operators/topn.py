"""Keep the first row of each group under an ordering.

``row_number() = 1`` over a window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so every map
task sends at most one row per key: a key holding a third of all rows costs no
more shuffle than any other.  ``max_by`` over a struct would also work but skips
NULL ordering keys, which the change ordering needs to rank first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__tidemark_rank"


def keep_first(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
) -> DataFrame:
    """One row per distinct ``partition_by`` value: the first under ``order_by``.

    NULL keys form one group.  Rows tied on every ordering column are
    interchangeable; any one of them is returned.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)
