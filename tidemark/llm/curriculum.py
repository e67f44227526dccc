"""Mixing sources over the course of a training run.

Every source has a target, the number of words that training takes from it, and a schedule, how
strongly it is wanted as training goes on.  The schedule's integral is the source's cumulative
demand.  A document that stands at some place in its source's word stream is trained on when the
demand reaches that place.  Sources with a target above their size are read again from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_source

MOST_PASSES = 3


def capped_targets(sizes: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """`sizes` (source, source_size, weight) with `target`: all sizes' sum, shared by weight.

    No target exceeds `passes` times its source's size; what is above goes to the other sources by
    weight, until none is above.  One row for each source, so the windows here hold as many rows
    as there are sources.
    """
    full = F.col("source_size") * passes
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    # Sources fill up in this order; the first that can bear its share sets the share of the rest.
    share = sizes.withColumn("share", (total - before) / rest).where(F.col("share") * F.col("weight") <= full)
    share = F.broadcast(share.agg(F.min_by("share", full / F.col("weight")).alias("share")))  # one row
    return sizes.join(share).withColumn("target", F.least(full.cast("double"), F.col("share") * F.col("weight"))).drop("share")


def reached_at(schedule: Column, part: Column) -> Column:
    """The time, 0 to 1, at which the integral of `schedule` has reached `part` of its whole.

    `schedule` holds weights at evenly spaced times, with straight lines between them.
    """
    steps = F.size(schedule) - 1
    areas = F.transform(F.sequence(F.lit(1), steps), lambda i: (F.get(schedule, i - 1) + F.get(schedule, i)) / 2)
    whole = F.aggregate(areas, F.lit(0.0), lambda a, x: a + x)
    start = F.struct(F.lit(0).alias("i"), (part * whole).alias("left"))

    def step(a: Column, area: Column) -> Column:
        past = (a["left"] >= area) & (a["i"] < steps - 1)
        more = F.struct((a["i"] + 1).alias("i"), (a["left"] - area).alias("left"))
        return F.when(past & (a["i"] >= 0), more).otherwise(F.struct(a["i"].alias("i"), a["left"].alias("left")))

    def solve(a: Column) -> Column:
        low = F.get(schedule, a["i"])
        rise = F.get(schedule, a["i"] + 1) - low
        root = F.sqrt(F.greatest(low * low + 2 * rise * a["left"], F.lit(0.0)))
        within = F.when(low + root > 0, 2 * a["left"] / (low + root)).otherwise(0.0)
        return (a["i"] + F.least(within, F.lit(1.0))) / steps

    return F.aggregate(areas, start, step, solve)


def mix_sources(docs: DataFrame, plan: DataFrame, text: str = "text", key: str = "doc_id", cells: int = 256) -> DataFrame:
    """`docs` with `size`, `source_size`, `target`, `taken` and `positions`.

    `plan` has a row for each value of `source`, null included: source_size, target and schedule.
    A source's documents stand in a random but repeatable order.  `taken` is the number of words
    that training takes from the document, all passes counted; a source's last document may be
    taken in part, so that the source meets its target to the word.  `positions` are the times,
    0 to 1, at which training comes to it.  `size` counts words, 0 for null.

    Running totals are taken inside `cells` parts of each source, on top of the parts' own totals,
    so a source that holds most rows is spread over tasks.  Columns of the input with the names of
    the new ones are replaced.
    """
    new = ["size", "source_size", "target", "taken", "positions"]
    docs = docs.drop(*new).withColumn("size", count_words(text)).withColumn("__order", F.xxhash64(key, text))
    docs = docs.withColumn("__cell", F.pmod("__order", F.lit(cells)).cast("int"))
    parts = docs.groupBy("source", "__cell").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    parts = parts.join(plan.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    parts = parts.select(
        F.col("source").alias("__source"), F.col("__cell").alias("__part"), "before", "source_size", "target", "schedule"
    )
    docs = docs.join(parts, docs["source"].eqNullSafe(parts["__source"]) & (docs["__cell"] == parts["__part"]))
    within = Window.partitionBy("__source", "__part").orderBy("__order", key, "size")
    upto = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    docs = docs.withColumn("__start", F.col("before") + upto - F.col("size"))

    starts = F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), lambda k: F.col("__start") + k * F.col("source_size"))
    goal = F.round("target").cast("long")
    taken = F.aggregate(
        starts, F.lit(0).cast("long"), lambda a, at: a + F.greatest(F.lit(0), F.least(F.col("size"), goal - at))
    )
    reached = F.filter(starts, lambda at: (at < goal) & (F.col("size") > 0))
    positions = F.transform(reached, lambda at: reached_at(F.col("schedule"), at / goal))
    return docs.withColumn("taken", taken).withColumn("positions", positions).drop(
        "__order", "__cell", "__source", "__part", "__start", "before", "schedule"
    )


def count_words(text: str) -> Column:
    """Number of words in a text, 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def default_plan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Targets and schedules of the sources of `docs`, in the order of their names, null last.

    Weights 5, 2 and 1 repeat.  The first of each three is wanted evenly, the second ever less and
    the third ever more.
    """
    sizes = docs.groupBy("source").agg(F.sum(count_words(text)).alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    schedules = F.array(*[F.array(*map(F.lit, x)) for x in ([1.0, 1.0, 1.0], [3.0, 1.0, 0.5], [0.5, 1.0, 3.0])])
    sizes = sizes.withColumn("turn", turn).withColumn("weight", F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), F.col("turn")))
    sizes = sizes.withColumn("schedule", F.get(schedules, F.col("turn"))).drop("turn")
    return capped_targets(sizes).drop("weight")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words training takes from each document, and when it comes to it.

    Sorted by the first time that training comes to a document; those that it leaves out are last.
    """
    docs = read_source(spark, sf_dir, "documents")
    mixed = mix_sources(docs, default_plan(docs))
    mixed = mixed.select("doc_id", "size", "source_size", "target", "taken", "positions")
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """`docs` as training reads them: whole documents, repeated or left out as the mix says, sorted.

    A document of which the mix takes less than half in a pass is left out of that pass.  Those
    without words are left out.
    """
    mixed = mix_sources(docs.withColumn("__row", F.struct("*")), default_plan(docs))
    whole = F.round(F.col("taken") / F.col("size")).cast("int")
    passes = mixed.where("size > 0").select(
        "__row", F.explode(F.slice("positions", F.lit(1), whole)).alias("__position")
    )
    return passes.orderBy("__position").select("__row.*")
