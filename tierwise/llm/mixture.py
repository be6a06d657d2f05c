"""Mixing sources to target weights with Pareto order sampling.

Every source gets a target in words. All its documents are first taken as many whole
times as the target allows; the rest of it is a sample of single copies. A document's
chance to be in the sample grows with its size, so that the expected words meet the
target. Long documents can so become certain; they come first, and short ones fill what
is left. The others are ranked by their random odds divided by their inclusion odds, and
the lowest ranks are taken until the source's words reach the target. A document that
is too long for the words still missing is left out, and the next ranks go on.

The outcome is a plan with one row per source, which decides about a document
from its source and id alone, so that no list of documents is ever joined.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tierwise.llm.common import stored, text_bytes

#: Ranks are summed in so many bins per source; only one bin is ordered row by row.
BINS = 1 << 16
#: Documents after a cut that are tried one by one before ranks are summed again.
FILLERS = 64
STEPS = "array<struct<first: double, last: double, most: double>>"


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    return pa.array([len(t.split()) for t in text_bytes(text)], pa.int64())


def source_targets(sizes: DataFrame, share: float, ceiling: float) -> DataFrame:
    """Add ``target`` to rows of (source, weight, source_size): ``share`` of all
    sizes, dealt by weight. No target passes ``ceiling`` times its source's size;
    what is cut there goes to the other sources by weight. One row per source, so
    ordering them all in one task is cheap."""
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0.0))
    capped = sizes.withColumn("cap", F.col("source_size") * F.lit(float(ceiling)))
    level = (F.lit(share) * F.sum("source_size").over(every) - before("cap")) / (
        F.sum(F.col("weight").cast("double")).over(every) - before(F.col("weight").cast("double"))
    )
    filled = capped.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    # The first source that is not full sets the level for all that follow it.
    last = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "source", "level"))).over(every)
    target = F.when(F.col("full"), F.col("cap")).otherwise(last["level"] * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def draw(key: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the key and the seed alone."""
    return (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def chances_per_word(rows: DataFrame, drawn: DataFrame) -> DataFrame:
    """Per source (s) of ``drawn`` (s, rest) the factor ``per_word`` that gives documents
    the chance min(1, per_word * size), with ``rest`` as the expected sum of sizes.

    Going down the sizes, those for which the factor would pass 1 are certain; the first
    for which it does not settles it. Only the distinct sizes of a source are ordered."""
    sizes = rows.where("size > 0").groupBy("source", "size").agg(F.count("*").cast("double").alias("n"))
    sizes = sizes.join(F.broadcast(drawn), F.col("source").eqNullSafe(F.col("s")))
    down = Window.partitionBy("source").orderBy(F.col("size").desc())
    certain = F.coalesce(F.sum(F.col("n") * F.col("size")).over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    squares = F.sum(F.col("n") * F.col("size") * F.col("size")).over(down.rowsBetween(0, Window.unboundedFollowing))
    factors = sizes.select("s", "size", ((F.col("rest") - certain) / squares).alias("per_word"))
    return factors.where(F.col("per_word") * F.col("size") < 1).groupBy("s").agg(F.max_by("per_word", "size").alias("per_word"))


def inclusion(size: Column, per_word: Column) -> Column:
    return F.least(F.lit(1.0), per_word * size)


def pareto_rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, as x / (1 + x), which keeps the order. Certain
    documents rank 0."""
    u = draw(key, seed)
    return u * (1 - chance) / (u * (1 - chance) + (1 - u) * chance)


def mixture_plan(
    docs: DataFrame, weights: DataFrame, share: float, ceiling: float = 2.0, seed: int = 7,
    key: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """How to mix ``docs``: per source its ``source_size``, ``target``, ``whole``
    copies of every document, the chance ``per_word`` of one more, and the ``steps`` that
    say who gets it: ranks from ``first`` to ``last`` with at most ``most`` words.

    ``weights`` has one row per source (source, weight > 0); null is a source of its
    own. A null text has no words. Rows that share a key share their draw. An empty
    table gives an empty plan.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    rows = stored(rows, "mixture-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(weighted.select("source", "weight", "source_size"), share, ceiling)
    targets = stored(targets.withColumn("whole", F.floor(expected + 1e-12)), "mixture-targets")

    rest = F.col("target") - F.col("whole") * F.col("source_size")
    drawn = targets.select(F.col("source").alias("s"), rest.alias("rest")).where("rest > 0")
    drawn = drawn.join(chances_per_word(rows, drawn).withColumnRenamed("s", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    drawn = stored(drawn, "mixture-chances")
    targets = targets.join(drawn.drop("rest"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    ranked = rows.where("size > 0").join(F.broadcast(drawn), F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "size", pareto_rank(F.col("id"), inclusion(F.col("size"), F.col("per_word")), seed).alias("rank")
    )
    ranked = stored(ranked.withColumn("bin", F.floor(F.col("rank") * BINS)), "mixture-ranks")
    state = drawn.select("s", F.col("rest").alias("gap"), F.lit(-1.0).alias("after"), F.array().cast(STEPS).alias("steps"))
    state, done = stored(state, "mixture-steps"), []
    while not state.isEmpty():
        state = stored(next_steps(ranked, state), "mixture-steps")
        done.append(state.where("after is null or gap < 1").select("s", "steps"))
        state = state.where("after is not null and gap >= 1")
    steps = reduce(DataFrame.union, done, state.select("s", "steps"))
    plan = targets.join(steps, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    return stored(plan, "mixture-plan")


def next_steps(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Fill the ``gap`` of every source from the ranks behind ``after``: in one step up
    to the first document that does not fit, then by single ones of those that follow.
    ``after`` is null where no document is left to try."""
    fitting = ranked.join(F.broadcast(state.drop("steps")), F.col("source").eqNullSafe(F.col("s")))
    fitting = fitting.where((F.col("rank") > F.col("after")) & (F.col("size") <= F.col("gap"))).select("source", "size", "rank", "bin", "gap")
    by_bin = Window.partitionBy("source").orderBy("bin")
    bins = fitting.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.count("*").alias("n"), F.first("gap").alias("gap"))
    bins = bins.withColumn("total", F.sum("words").over(by_bin)).withColumn("open", F.col("total") > F.col("gap"))
    passed = F.sum(F.when(F.col("open"), F.col("n")).otherwise(0)).over(by_bin) - F.col("n")
    # From the bin in which the gap is filled on, as many bins as hold the fillers.
    edge = bins.withColumn("passed", passed).withColumn("start", F.min(F.when(F.col("open"), F.col("bin"))).over(Window.partitionBy("source")))
    edge = edge.where(F.col("open") & (F.col("passed") < FILLERS))
    edge = edge.select(F.col("source").alias("e"), F.col("bin").alias("b"), (F.col("total") - F.col("words")).alias("below"), "start")
    near = fitting.join(edge, F.col("source").eqNullSafe(F.col("e")) & (F.col("bin") == F.col("b")))
    # Rows of equal rank are taken together.
    near = near.groupBy("source", "rank").agg(
        F.sum("size").alias("size"), F.first("gap").alias("gap"), F.first("below").alias("below"), F.first("start").alias("start")
    )
    by_rank = Window.partitionBy("source").orderBy("rank")
    below = F.min("below").over(Window.partitionBy("source"))
    near = near.withColumn("below", below).withColumn("total", F.col("below") + F.sum("size").over(by_rank))
    near = near.withColumn("fits", F.col("total") <= F.col("gap"))
    near = near.withColumn("place", F.sum(F.when(F.col("fits"), 0).otherwise(1)).over(by_rank))
    ends = near.where(F.col("fits") | (F.col("place") <= FILLERS)).groupBy("source").agg(
        F.greatest(F.max(F.when(F.col("fits"), F.col("rank"))), F.min("start") / BINS).alias("cut"),
        F.max("rank").alias("tried"),
        (F.first("gap") - F.coalesce(F.max(F.when(F.col("fits"), F.col("total"))), F.min("below"))).alias("left"),
        F.array_sort(F.collect_list(F.when(~F.col("fits"), F.struct("rank", "size")))).alias("next"),
    )
    fill = F.aggregate(
        "next",
        F.struct(F.col("left").alias("gap"), F.array().cast("array<double>").alias("ranks")),
        lambda acc, doc: F.when(
            doc["size"] <= acc["gap"],
            F.struct((acc["gap"] - doc["size"]).alias("gap"), F.concat(acc["ranks"], F.array(doc["rank"])).alias("ranks")),
        ).otherwise(acc),
    )
    ends = ends.select("source", "cut", "tried", fill.alias("fill"))
    step = lambda first, last: F.struct(first.alias("first"), last.alias("last"), F.col("most"))
    # Without a cut, all that is left fits.
    bulk = F.array(step(F.col("after"), F.coalesce("cut", F.lit(1.0))))
    single = F.coalesce(F.transform("fill.ranks", lambda rank: step(rank, rank)), F.array().cast(STEPS))
    return state.withColumnRenamed("gap", "most").join(ends, F.col("s").eqNullSafe(F.col("source")), "left").select(
        "s", F.coalesce("fill.gap", "most").alias("gap"), F.col("tried").alias("after"), F.concat("steps", bulk, single).cast(STEPS).alias("steps")
    )


def copies(key: Column, size: Column, plan: DataFrame, seed: int = 7) -> Column:
    """Copies of a document, given its key, its words and its source's plan row."""
    rank = pareto_rank(key, inclusion(size, plan["per_word"]), seed)
    own = F.filter(plan["steps"], lambda s: (rank > s["first"]) & (rank <= s["last"]) | (rank == s["last"]))
    return plan["whole"] + F.when((size > 0) & (size <= F.get(own, F.lit(0))["most"]), 1).otherwise(0)


def mixed(
    docs: DataFrame, plan: DataFrame, seed: int = 7, key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """``docs`` as the plan mixes them: each row as often as it is taken."""
    sized = docs.withColumn("mixture size", word_count(docs[text]))
    taken = sized.join(plan, sized[source].eqNullSafe(plan["source"]))
    times = copies(sized[key], sized["mixture size"], plan, seed).cast("int")
    again = F.explode(F.array_repeat(F.lit(1), times)).alias("mixture copy")
    return taken.select(*(sized[c] for c in docs.columns), again).drop("mixture copy")
