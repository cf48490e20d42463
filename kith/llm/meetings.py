"""Dealing the members of groups to tasks so that every two members of a group meet.

A small group meets as a whole.  A large one is cut into parts of bounded size, and
every two parts meet in a task of their own, so no task ever holds a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The side of a part that meets by itself.
ALONE = 2


def dealt(rows: DataFrame, group: str, member: Column, most: int, weight: Column | None = None) -> DataFrame:
    """``rows`` with ``meeting`` (long) and ``side``, once for each meeting a row takes part in.

    ``member`` tells the rows of a group apart.  A part weighs about ``most``; each row weighs 1 by
    default.  Groups of a single row are left out, as nobody is there to meet.

    Two different parts meet once, as sides 0 and 1.  Each part also meets by itself, on side ``ALONE``.
    """
    sizes = (
        rows.groupBy(group)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.lit(1) if weight is None else weight).alias("_weight"))
        .where("_rows > 1")
        .select(group, F.ceil(F.greatest(F.col("_weight"), F.lit(1)) / most).cast("int").alias("_parts"))
    )
    own = F.pmod(F.xxhash64(member, F.lit("part")), F.col("_parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    placed = rows.join(sizes, group).withColumn("_own", own).withColumn("_other", other)
    return placed.select(
        *rows.columns,
        F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("meeting"),
        F.when(F.col("_own") == F.col("_other"), ALONE).otherwise((F.col("_own") > F.col("_other")).cast("int")).alias("side"),
    )


def whole_runs(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """The rows of all batches, sorted by ``column``, regrouped so that no value is cut in two."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = int(batch[column].searchsorted(batch[column].iloc[-1]))
        if waiting and (last or waiting[-1][column].iloc[-1] != batch[column].iloc[0]):
            yield pd.concat([*waiting, batch[:last]], ignore_index=True)
            waiting = []
        elif last:
            yield batch[:last]
        waiting.append(batch[last:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)
