"""Mixing sources to target weights over the course of training.

Every source has a weight for each equal stage of training. The integral of
its schedule decides how many words the source gives; its documents, in a
seeded order, are laid along the source's cumulative demand, and inverting that
demand gives each copy of a document its position in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
# Prefix sums run over this many hash ranges of a source first and inside each
# range after that, so a source with most of the corpus is spread over all tasks.
RANGES = 1 << 16


# A weight for each third of training. The sources weigh 1, 2 and 3 on average:
# the first kind comes late, the second early, the third more and more.
CURRICULUM = ((0.0, 1.0, 2.0), (3.0, 2.0, 1.0), (2.0, 3.0, 4.0))


def word_count(text: str) -> Column:
    """Words in the text of that column; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_schedules(rank: Column, schedules: tuple[tuple[float, ...], ...] = CURRICULUM) -> Column:
    """A schedule per source: the given ones in turn, by the source's rank from 0."""
    listed = F.array(*(F.array(*map(F.lit, weights)) for weights in schedules))
    return F.element_at(listed, (rank % len(schedules) + 1).cast("int"))


def source_targets(sources: DataFrame, schedule=cycled_schedules, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source of (source_key, source, source_size).

    `schedule` maps the source's rank (code point order, null last) to an array
    of weights, one per equal stage of training. All sources together give as
    many words as they hold. None gives more than `max_passes` times its size:
    what exceeds that goes to the others by weight, until none is above. Adds
    schedule and target. The table has one row per source.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    weighed = (
        sources.withColumn("schedule", schedule(F.row_number().over(everything) - 1))
        .withColumn("weight", F.expr("aggregate(schedule, 0D, (a, x) -> a + x)"))
        .withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * float(max_passes)).otherwise(0.0))
    )
    # Sources reach their caps in order of cap / weight: `level` is the words per
    # unit of weight if exactly the sources before this one are capped. It falls
    # once it fits the source itself, so the highest that fits is the right one.
    by_need = Window.orderBy(F.col("cap") / F.nullif(F.col("weight"), F.lit(0.0)), "source_key")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (
        F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.nullif(F.sum("weight").over(after), F.lit(0.0))
    levels = weighed.withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return levels.withColumn(
        "target", F.coalesce(F.least("cap", F.max(reached).over(whole) * F.col("weight")), F.lit(0.0))
    ).drop("level", "cap", "weight")


def place(
    docs: DataFrame, schedule=cycled_schedules, max_passes: int = MAX_PASSES, seed: int = 17, carried: tuple[str, ...] = ("*",)
) -> DataFrame:
    """How often each document of (doc_id, text, source) is used, and when.

    Returns `doc` (the `carried` columns of the input row; texts are shuffled only
    if they are among them), size (words in the text, null: 0), source_size, target (of its source), passes and positions (one number from
    0 to 1 per use, the point of training at which it comes). Documents are
    used whole, so a source's words miss its target by half a document at most.
    Repeated rows count as documents of their own; no documents give no rows.
    """
    sized = docs.select(
        F.struct(*carried).alias("doc"),
        "doc_id",
        word_count("text").alias("size"),
        # A key without nulls, so that joins and windows share one partitioning.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.xxhash64("doc_id", F.lit(seed)).alias("shuffled"),
    ).withColumn("range", F.pmod("shuffled", F.lit(RANGES)).cast("int"))

    ranges = sized.groupBy("source_key", "range").agg(F.sum("size").alias("words"))
    totals = (
        ranges.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("source", F.when(F.col("source_key") != "", F.expr("substring(source_key, 2)")))
    )
    targets = source_targets(totals, schedule, max_passes).drop("source")
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "source_key", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("range_start")
    ).join(targets, "source_key")

    # Rows that share all of these are alike in everything but their text.
    inside = Window.partitionBy("source_key", "range").orderBy("shuffled", "doc_id", "size")
    middle = (
        F.col("range_start")
        + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("size") / 2
    )
    uses = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda p: p * F.col("source_size") + F.col("middle")),
        lambda at: (at <= F.col("target")) & (F.col("target") > 0),
    )
    return (
        sized.join(starts, ["source_key", "range"])
        .withColumn("middle", middle)
        .withColumn("uses", uses)
        .select(
            "doc", "size", "source_size", "target", F.size("uses").alias("passes"),
            F.transform("uses", lambda at: position(at / F.col("target"), F.col("schedule"))).alias("positions"),
        )
    )


def position(share: Column, schedule: Column) -> Column:
    """When a source has given this share of its words: the inverse of its cumulative schedule.

    Each stage adds its finished part. A source of weight 0 gives nothing, so has no position.
    """
    total = F.aggregate(schedule, F.lit(0.0), lambda a, w: a + w)
    state = F.struct(F.lit(0.0).alias("given"), F.lit(0.0).alias("done"))

    def stage(s: Column, weight: Column) -> Column:
        part = weight / total
        done = F.when(part > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (share - s["given"]) / part))).otherwise(
            (share > s["given"]).cast("double")
        )
        return F.struct((s["given"] + part).alias("given"), (s["done"] + done).alias("done"))

    return F.aggregate(schedule, state, stage)["done"] / F.size(schedule)


def mix(docs: DataFrame, schedule=cycled_schedules, max_passes: int = MAX_PASSES) -> DataFrame:
    """The training mix: each use of a document as a row with the input's columns, in training order."""
    placed = place(docs, schedule, max_passes)
    used = placed.select("doc", F.explode("positions").alias("position"))
    return used.repartitionByRange("position").sortWithinPartitions("position", "doc.doc_id").select("doc.*")


def numbered_mix(docs: DataFrame, schedule=cycled_schedules, max_passes: int = MAX_PASSES) -> DataFrame:
    """The training mix of documents with a unique `row`, with what placed each use.

    Returns row, doc (the input row), source_size, target and position, in
    training order. `docs` is read more than once and must number its rows alike
    each time. Texts join their positions without being sorted, which takes less
    memory than `mix`.
    """
    placed = place(docs, schedule, max_passes, carried=("row",)).where("passes > 0")
    placed = placed.select("doc.row", "source_size", "target", "positions")
    used = docs.select("row", F.struct("*").alias("doc")).join(placed.hint("shuffle_hash"), "row")
    used = used.select("row", "doc", "source_size", "target", F.explode("positions").alias("position"))
    return used.repartitionByRange("position").sortWithinPartitions("position", "doc.doc_id")
