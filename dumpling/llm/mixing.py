"""Mixing documents of several sources to target weights by Pareto order sampling.

Each source gets a target number of words, which is shared out over its documents as an
expected number of copies of each. Whole copies are certain; the fraction that remains is
the chance of one copy more. These unequal chances are met by order sampling: each document
draws a number ``u`` from its own content and is ranked by its odds ``u / (1 - u)`` divided by
the odds of its inclusion, and the lowest ranks are taken until the target is reached, so the
sample has a fixed size in words whatever the draws are.

Everything is a DataFrame expression. Texts are read once, for their sizes. No source is
brought to one task: ranks are first counted in fine steps, and only the documents of the
one step in which the target is reached are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dumpling.llm.storage import saved
from dumpling.llm.texts import free_name
from dumpling.operators.ordering import with_positions

MAX_COPIES = 3
#: Steps in which the ranks of a source are counted.
STEPS = 65_536
_WORD = r"[^\x20\x09-\x0D]+"


def weights_in_turn(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """``source, weight``: the sources of ``docs`` in byte order, null last, with ``weights`` in turn."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    numbered = with_positions(sources, F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return numbered.select("source", turn[((F.col("pos") - 1) % len(weights)).cast("int")].alias("weight"))


def shared_out(items: DataFrame, totals: DataFrame, group: str) -> DataFrame:
    """``items`` with ``share``: each group's ``total`` divided by ``weight``, no share above its item's ``cap``.

    What capped items leave over is divided among the others, again by weight, until no
    share is above its cap. Each round reads two numbers for a group and caps at least one
    more item, or is the last.
    """
    full = F.col("cap") <= F.col("level") * F.col("weight")
    levels, n_full = totals.select(group, "total").withColumn("level", F.lit(0.0)), None
    while True:
        placed = items.join(levels, items[group].eqNullSafe(levels[group])).drop(levels[group])
        left = F.col("total") - F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0))
        counted = placed.groupBy(group, "total", "level").agg(
            F.count_if(full).alias("n_full"), (left / F.sum(F.when(~full, F.col("weight")))).alias("raised")
        )
        counted = saved(counted, "mix-levels")
        before, n_full = n_full, counted.agg(F.sum("n_full")).first()[0]
        if n_full == before or n_full is None:
            share = F.when(full, F.col("cap")).otherwise(F.col("level") * F.col("weight"))
            return placed.withColumn("share", share).drop("level", "total")
        levels = counted.select(group, "total", F.coalesce("raised", "level").alias("level"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    keep: list[str],
    source_col: str = "source",
    text_col: str = "text",
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The columns ``keep`` of all ``docs`` with ``size, source_size, target, copies``.

    ``weights`` has one row for each ``source``, null being a source too, and its ``weight``.
    Together the sources get as many words as all documents have, shared by weight, but none more than
    ``MAX_COPIES`` times its own. ``size`` is the document's number of words, ``source_size`` and
    ``target`` are those of its source, and ``copies`` is how often the mix takes the document, 0 to
    ``MAX_COPIES``. The words taken from a source differ from its target by at most half the size of
    one document. With ``preference``, a positive number for each document, a document
    is expected in proportion more often than others of its source.

    The draw depends on ``seed``, the kept columns and the text, so reruns agree. Equal rows
    are drawn one by one. Null and empty texts have size 0 and no copies, as have documents of a
    source without a weight and those with no preference. A new column whose name ``keep``
    has already gets underscores added.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c).cast("string") for c in keep], text_col), 11)
    sized = docs.select(
        F.struct(*keep).alias("kept"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        ((draw + 0.5) / float(1 << 53)).alias("draw"),
        F.greatest(F.coalesce((F.lit(1.0) if preference is None else preference).cast("double"), F.lit(0.0)), F.lit(0.0)).alias("preference"),
    )
    sized = saved(sized, "mix-sizes")

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(0))
    weighted = sizes.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")), "left")
    caps = weighted.select(
        "all", "source", "source_size", (MAX_COPIES * F.col("source_size")).cast("double").alias("cap"), F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
    everything = sizes.groupBy("all").agg(F.sum("source_size").cast("double").alias("total"))
    targets = saved(shared_out(saved(caps, "mix-sources"), everything, "all").select("source", "source_size", F.col("share").alias("total")), "mix-targets")

    wanted = sized.withColumn("cap", (MAX_COPIES * F.col("size")).cast("double")).withColumn("weight", F.col("preference") * F.col("size"))
    wanted = shared_out(wanted, targets, "source").withColumn("expected", F.when(F.col("size") > 0, F.col("share") / F.col("size")).otherwise(0.0))
    whole = F.floor("expected")
    chance = F.col("expected") - whole
    odds_ratio = F.col("draw") * (1 - chance) / (F.col("draw") * (1 - chance) + (1 - F.col("draw")) * chance)
    ranked = wanted.select("kept", "source", "size", whole.alias("whole"), chance.alias("chance"), F.when(chance > 0, odds_ratio).alias("place"))
    ranked = ranked.withColumn("step", F.floor(F.col("place") * STEPS))
    return _taken(ranked, targets, keep)


def _taken(ranked: DataFrame, targets: DataFrame, keep: list[str]) -> DataFrame:
    """Take one copy more of the lowest places of each source until the words left to its target are reached."""
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.sum(F.col("chance") * F.col("size")).alias("due"))
    in_source = Window.partitionBy("source")
    running = in_source.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.where("step is not null").select(
        "source", "step", F.coalesce(F.sum("words").over(running), F.lit(0)).alias("before"), F.sum("due").over(in_source).alias("due")
    )
    last = steps.where("before <= due").groupBy("source").agg(F.max("step").alias("last"), F.max_by(F.col("due") - F.col("before"), "step").alias("left"))
    cuts = targets.join(last.withColumnRenamed("source", "cut"), F.col("source").eqNullSafe(F.col("cut")), "left").drop("cut")
    cuts = saved(cuts.withColumnRenamed("source", "named"), "mix-cuts")
    placed = ranked.join(cuts, F.col("source").eqNullSafe(F.col("named")))

    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("place", "kept").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    at_cut = placed.where("step = last").withColumn("extra", (before + F.col("size") / 2 <= F.col("left")).cast("int"))
    others = placed.where("not coalesce(step = last, false)").withColumn("extra", F.coalesce((F.col("step") < F.col("last")).cast("int"), F.lit(0)))
    made = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("total"), "copies": (F.col("whole") + F.col("extra")).cast("int")}
    kept = ranked.select("kept.*")
    return others.unionByName(at_cut).select(
        *[F.col("kept")[c].alias(c) for c in keep], *[value.alias(free_name(kept, name)) for name, value in made.items()]
    )
