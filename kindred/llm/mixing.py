"""Mix sources to target weights by repeating and sampling whole documents.

A source whose target is r times its size gives floor(r) whole copies of every
document. The remaining share p of its words is a Pareto order sample: each document
has a fixed random number u and inclusion odds w * p / (1 - p), where w is its own
weight, and those with the smallest (u / (1 - u)) / (w * p / (1 - p)) are taken until
the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
ORDER_CELLS = 1 << 16
FILLS = 5


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycle_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources (column ``source``), in code point order with null last, the
    ``weights`` in turn."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, most_copies: int = 3) -> DataFrame:
    """Share all words among the sources by weight (columns ``source``, ``weight``,
    ``source_size``; one row each). A target stops at ``most_copies`` times the
    source's size, and the excess goes to the others by weight.

    Sources reach their stop in the order of size / weight, so the level at which
    the rest shares what is left follows from running sums in that order.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    stop = most_copies * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(order), F.lit(0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    level = sizes.select("*", stop.alias("stop"), (left / weight).alias("level"))
    open_level = F.max(F.when(F.col("weight") * F.col("level") <= F.col("stop"), F.col("level"))).over(everything)
    return level.select("source", "source_size", F.least(F.col("stop").cast("double"), F.col("weight") * open_level).alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    most_copies: int = 3,
    seed: int = 42,
    worth: Column | None = None,
) -> DataFrame:
    """Decide how often each document goes into the mix.

    ``weights`` has ``source`` and ``weight`` (above 0), one row for each source;
    without it ``cycle_weights`` holds. ``worth`` is the weight of a document within its
    source (1 where it is null, not finite or not above 0); by default it grows with the
    logarithm of the words, so that fuller texts are likelier. Returns ``documents`` and a struct column
    ``mix`` with ``size`` (words), ``source_size``, ``target`` (words that the mix
    should take from the source) and ``copies`` (0 to ``most_copies``).

    The words taken from a source stay below its target, by less than a short
    document where it has any left. The same rows and seed give the same mix; rows
    that are equal in id and text go in together. Null texts have size 0; documents
    without a source are one source; an empty table stays empty.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    key = F.xxhash64(F.lit(seed), F.col(id_column).cast("string"), F.col(text_column))
    uniform = (F.shiftrightunsigned(key, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    size = word_count(F.col(text_column))
    worth = (worth if worth is not None else 1 + F.log1p(size)).cast("double")
    worth = F.when((worth > 0) & (worth < float("inf")), worth).otherwise(1.0)
    sized = documents.select(
        whole, F.col(source_column).cast("string").alias("source"), uniform.alias("u"), size.alias("size"), worth.alias("worth")
    )
    rows = materialize(sized.drop("row"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights if weights is not None else cycle_weights(sizes)
    sizes = sizes.join(weights.select(F.col("source").alias("of"), "weight"), F.expr("source <=> of")).drop("of")
    plan = _pareto_sample(rows, source_targets(sizes, most_copies))
    mixed = _with_plan(sized, plan)
    mix = F.struct("size", "source_size", "target", (F.col("whole") + _drawn().cast("int")).alias("copies"))
    return mixed.select("row", mix.alias("mix")).select(*[F.col(f"row.`{c}`").alias(c) for c in documents.columns if c != "mix"], "mix")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan; ``ratio`` is its place in the Pareto order."""
    joined = rows.join(plan.withColumnRenamed("source", "of"), F.expr("source <=> of")).drop("of")
    return joined.withColumn("ratio", F.try_divide(F.col("u") / (1 - F.col("u")), F.col("worth") * F.col("share") / (1 - F.col("share"))))


def _drawn() -> Column:
    """Whether a draw of the source's plan took the document."""
    return F.exists("draws", lambda d: (F.col("size") <= d["room"]) & (F.col("ratio") <= d["last"]))


def _pareto_sample(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Plan each source: ``whole`` copies of every document, and draws.

    A draw takes the documents of at most ``room`` words whose ratio is at most
    ``last``. The first has the room of the whole remainder and stops before the
    document that would exceed it; the next ones fill what is left with shorter
    documents in the same order. The stop is found from sums over narrow cells of
    the order, then row by row in one cell, so no task sorts a whole source.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + F.lit(1e-12)).cast("int")
    plan = targets.withColumn("whole", whole).withColumn("share", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    plan = plan.withColumn("room", F.col("share") * F.col("source_size"))
    plan = materialize(plan.withColumn("draws", F.expr("cast(array() as array<struct<room: double, last: double>>)")))
    for _ in range(FILLS):
        left = _with_plan(rows, plan).where((F.col("size") > 0) & (F.col("size") <= F.col("room")) & ~_drawn())
        left = left.withColumn("cell", F.floor(F.col("ratio") / (1 + F.col("ratio")) * ORDER_CELLS))
        in_order = Window.partitionBy("source").orderBy("cell")
        cells = left.groupBy("source", "cell").agg(F.sum("size").alias("words"), F.max("ratio").alias("last"), F.first("room").alias("room"))
        cells = cells.withColumn("through", F.sum("words").over(in_order))
        fits = F.col("through") <= F.col("room")
        cells = cells.groupBy("source").agg(
            F.max(F.when(fits, F.col("through"))).alias("before"), F.max(F.when(fits, F.col("last"))).alias("before_last"), F.min(F.when(~fits, F.col("cell"))).alias("stop")
        )
        cells = materialize(cells.na.fill({"before": 0, "before_last": -1.0})).withColumnRenamed("source", "of")
        edge = left.join(cells, F.expr("source <=> of and cell = stop")).drop("of")
        through = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("ratio"))
        edge = edge.withColumn("through", through).where("through <= room").groupBy("source").agg(F.max("through").alias("through"), F.max("ratio").alias("last"))
        edge = edge.withColumnRenamed("source", "at")
        plan = plan.join(cells, F.expr("source <=> of"), "left").join(edge, F.expr("source <=> at"), "left")
        draw = F.struct(F.col("room"), F.coalesce("last", "before_last").alias("last"))
        plan = materialize(
            plan.select(
                "source", "source_size", "target", "whole", "share",
                (F.col("room") - F.coalesce("through", "before", F.lit(0))).alias("room"),
                F.when(F.col("before").isNull(), F.col("draws")).otherwise(F.array_append("draws", draw)).alias("draws"),
            )
        )
    return plan
