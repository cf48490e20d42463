"""Mixing sources to target weights, in DataFrame functions only.

Documents fall into cells by source, language and topic.  Iterative proportional
fitting rakes the cells' token weights: it scales them to the wanted shares of
each property in turn until they stop moving.  Each document is then kept with the
probability of its cell, so the sample has the wanted mixture in expectation.

The cell that is wanted most, for the tokens it has, sets the rate of all others.  A few
documents of a rare value must not do that, so the rarest cells are kept whole and
the others raked among themselves.

Only the table of cells is worked on repeatedly.  Documents are never shuffled as
long as that table is small enough for Spark to broadcast by its measured size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.session import Rounds

DIMENSIONS = ("source", "lang", "topic")

# Wanted shares: an exponent below 1 flattens the shares found; a dict names shares by value.
TARGETS: dict[str, float | dict] = {"source": 0.8, "lang": 0.8, "topic": 0.9}

# A document belongs to the first topic of which it holds a cue.  Contact details may have been masked.
TOPIC_CUES = {
    "legal": ("icense", "opyright", "arranty"),
    "contact": ("@", "[EMAIL]", "[PHONE]"),
    "tabular": (" | ",),
}

# Part of all tokens that may still move in the last sweep.
TOLERANCE = 1e-5

# Sweeps worked out in one Spark job, as each is little work.
SWEEPS_PER_JOB = 5

# Cells for each partition while raking.  If one partition is enough, a sweep needs no shuffle.
CELLS_PER_PARTITION = 100_000

# Targets that no mixture of the cells can meet let the weights creep on without end, so raking stops here.
MOST_SWEEPS = 30

# The part of the sample that cells kept whole may make up.
KEPT_WHOLE = 0.01

# Lifts are told apart in so many steps for each doubling.
LIFT_STEPS = 8


def topic_of(text: Column, cues: dict[str, tuple[str, ...]] = TOPIC_CUES) -> Column:
    """The first topic with a cue in the text, else ``general``; null counts as empty."""
    plain, topic = F.coalesce(text, F.lit("")), F.lit("general")
    for name, phrases in reversed(cues.items()):
        topic = F.when(reduce(Column.__or__, [F.contains(plain, F.lit(p)) for p in phrases]), name).otherwise(topic)
    return topic


def token_count(text: Column) -> Column:
    """Words between white space; an empty text counts as one, so that every document has weight."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def with_target(cells: DataFrame, dimension: str, target: float | dict) -> DataFrame:
    """Adds ``<dimension>_share``, the part of all tokens wanted for the cell's value.

    Named shares are scaled down if they exceed 1 in all.  Values without a named
    share divide what is left in proportion to their tokens.
    """
    values = cells.groupBy(dimension).agg(F.sum("tokens").cast("double").alias("found"))
    if isinstance(target, dict):
        names = F.create_map(*[F.lit(x) for item in target.items() for x in item]) if target else None
        named = names[F.col(dimension)] if target else F.lit(None).cast("double")
        values = values.withColumn("named", named.cast("double"))
        sums = values.agg(F.sum("named"), F.sum(F.when(F.col("named").isNull(), F.col("found")))).first()
        given, others = sums[0] or 0.0, sums[1] or 0.0
        scale = max(given, 1.0) if others else given or 1.0
        share = F.coalesce(F.col("named") / scale, F.col("found") * (max(0.0, 1 - given / scale) / (others or 1.0)))
    else:
        flat = F.pow("found", F.lit(target))
        share = flat / (values.agg(F.sum(flat)).first()[0] or 1.0)
    wanted = values.select(F.col(dimension).alias("value"), share.alias(f"{dimension}_share"))
    return cells.join(wanted, F.col(dimension).eqNullSafe(F.col("value")), "left").drop("value")


def lifted(cells: DataFrame, targets: dict[str, float | dict]) -> DataFrame:
    """``cells`` with ``weight``, their part of the wanted mixture, and ``lift``, that part over the part they have.

    Where the targets contradict each other, the weights end between them, after ``MOST_SWEEPS`` sweeps at the latest.
    """
    rounds = Rounds(cells.sparkSession, "cells")
    cells = rounds.keep(cells)
    for dimension, target in targets.items():
        cells = with_target(cells, dimension, target)
    number, total = cells.agg(F.count(F.lit(1)), F.coalesce(F.sum("tokens"), F.lit(1))).first()
    parts = 1 + number // CELLS_PER_PARTITION
    cells = rounds.keep(cells.withColumn("weight", F.col("tokens") / total))
    moved, sweeps = 1.0, 0
    while moved > TOLERANCE and sweeps < MOST_SWEEPS:
        swept = cells.coalesce(parts)
        for _ in range(SWEEPS_PER_JOB):
            swept = swept.withColumn("before", F.col("weight"))
            for dimension in targets:
                now = F.sum("weight").over(Window.partitionBy(dimension))
                swept = swept.withColumn(
                    "weight", F.when(now > 0, F.col("weight") * F.col(f"{dimension}_share") / now).otherwise(0.0)
                )
        swept = rounds.keep(swept)
        sweeps += SWEEPS_PER_JOB
        moved = swept.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0
        cells = swept.drop("before")
    return cells.select(*targets, "tokens", "weight", (F.col("weight") * total / F.col("tokens")).alias("lift"))


def kept_whole(cells: DataFrame) -> Column:
    """Whether a cell of ``lifted`` is kept whole.

    These are the cells of the highest lifts, as far as they make up ``KEPT_WHOLE`` of the sample at most.
    """
    step = F.floor(F.log2("lift") * LIFT_STEPS)
    held = F.sum(F.col("weight") / F.col("lift"))
    sums = cells.where("lift > 0").groupBy(step.alias("step")).agg(F.sum("weight"), held)
    wanted, held, lowest = 0.0, 0.0, None
    for at, weight, tokens in sorted(sums.collect(), reverse=True):  # a row per step, however many cells there are
        wanted, held = wanted + weight, held + tokens
        others = max(0.0, 1 - wanted) / 2 ** (at / LIFT_STEPS)
        if held <= KEPT_WHOLE * (held + others):
            lowest = at
    return F.lit(False) if lowest is None else (F.col("lift") > 0) & (step >= lowest)


def rake(cells: DataFrame, targets: dict[str, float | dict]) -> DataFrame:
    """``cells`` with ``probability``: how likely a document of the cell is kept.

    ``cells`` has a column per key of ``targets``, and ``tokens``.
    """
    cells = lifted(cells, targets)
    whole = kept_whole(cells)
    rare = cells.where(whole)
    if not rare.isEmpty():
        cells = lifted(cells.where(~whole).select(*targets, "tokens"), targets)
    highest = cells.agg(F.max("lift")).first()[0] or 1.0
    others = cells.select(*targets, (F.col("lift") / highest).alias("probability"))
    return others.unionByName(rare.select(*targets, F.lit(1.0).alias("probability")))


def calibrated(documents: DataFrame, targets: dict[str, float | dict] = TARGETS) -> DataFrame:
    """Each document's cell, tokens, probability, and whether it is in the sample.

    ``documents`` has ``doc_id``, ``text``, ``source`` and ``lang``.  Nulls form a
    value of their own.  A document's fate hangs on a hash of its id and text, so a
    repeated run picks the same sample.  The given row is in the struct ``document``.
    """
    rows = documents.select(
        F.struct("*").alias("document"),
        "source",
        "lang",
        topic_of(F.col("text")).alias("topic"),
        token_count(F.col("text")).alias("n_tokens"),
    )
    cells = rake(rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), targets)
    same_cell = reduce(Column.__and__, [F.col(f"d.{c}").eqNullSafe(F.col(f"c.{c}")) for c in DIMENSIONS])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mixture"), "document.doc_id", "document.text"), 11) / float(1 << 53)
    return rows.alias("d").join(cells.alias("c"), same_cell).select(
        "d.*", "c.probability", (draw < F.col("c.probability")).alias("sampled")
    )


def sample(documents: DataFrame, targets: dict[str, float | dict] = TARGETS) -> DataFrame:
    """The documents of the sample, with their own columns."""
    return calibrated(documents, targets).where("sampled").select("document.*")
