"""Breadth-first search over search state rows (``id, neighbors, distance, color, parent``).

One level expands the frontier and merges the rows of each node:

* expand: every GRAY row turns BLACK and proposes, to each entry of its
  neighbour list, a row with an empty list, its distance plus one (NULL if
  its own is NULL), colour GRAY and itself as parent;
* merge: per id, the greatest non-empty neighbour list (entry by entry, as
  text), the least non-NULL distance, the least non-NULL parent among the rows
  at that distance, and the darkest colour (WHITE < GRAY < BLACK).

:func:`run_search` repeats levels until no row is GRAY. Neighbour lists never
change, so they are stored once; only distance, colour and parent are written
again at each level. Both tables stay hash-partitioned by id, so a level shuffles
only the proposals, which are reduced per target in each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.plans.common import observe_counts
from dumpling.session import fresh_path, list_dirs, materialize, partitions_for, path_exists, work_dir
from dumpling.sources.graph_text import parse_search_state
from dumpling.sources.writers import fits_search_state_line, write_search_state

STATE_COLUMNS = ["id", "neighbors", "distance", "color", "parent"]
# State rows per partition between levels: few enough that large graphs occupy all cores.
ROWS_PER_PARTITION = 100_000


def color_rank(color: Column) -> Column:
    """WHITE 0, GRAY 1, BLACK 2."""
    return F.when(color == "BLACK", 2).when(color == "GRAY", 1).otherwise(0)


def color_name(rank: Column) -> Column:
    return F.when(rank == 2, "BLACK").when(rank == 1, "GRAY").otherwise("WHITE")


def expand_frontier(state: DataFrame) -> DataFrame:
    """Every row once (GRAY turned BLACK) plus one proposal per neighbour entry of each GRAY row."""
    own = state.select(
        "id",
        "neighbors",
        "distance",
        F.when(F.col("color") == "GRAY", F.lit("BLACK")).otherwise(F.col("color")).alias("color"),
        "parent",
    )
    proposals = state.where(F.col("color") == "GRAY").select(
        F.explode("neighbors").alias("id"),
        F.array().cast("array<string>").alias("neighbors"),
        (F.col("distance") + 1).alias("distance"),
        F.lit("GRAY").alias("color"),
        F.col("id").alias("parent"),
    )
    return own.unionByName(proposals)


def merge_search_state(rows: DataFrame) -> DataFrame:
    """One row per id by the merge rule; unchanged by repeated rows and row order."""
    least = F.min(F.col("distance"))
    with_parent = F.min(
        F.when(F.col("distance").isNotNull() & F.col("parent").isNotNull(), F.struct("distance", "parent"))
    )
    merged = rows.groupBy("id").agg(
        F.max(F.when(F.size("neighbors") > 0, F.col("neighbors"))).alias("neighbors"),
        least.alias("distance"),
        with_parent.alias("_p"),
        F.max(color_rank(F.col("color"))).alias("_c"),
    )
    return merged.select(
        "id",
        F.coalesce(F.col("neighbors"), F.array().cast("array<string>")).alias("neighbors"),
        "distance",
        color_name(F.col("_c")).alias("color"),
        F.when(F.col("_p.distance") == F.col("distance"), F.col("_p.parent")).alias("parent"),
    )


def search_step(state: DataFrame) -> DataFrame:
    """One level: merge the rows of :func:`expand_frontier`."""
    return merge_search_state(expand_frontier(state))


def _proposals(state: DataFrame, lists: DataFrame) -> DataFrame:
    """Per target id: least proposed distance with its least parent, and whether anything was proposed."""
    raw = state.where(F.col("color") == "GRAY").join(lists, "id").select(
        F.explode("neighbors").alias("id"),
        (F.col("distance") + 1).alias("pd"),
        F.col("id").alias("pp"),
    )
    return raw.groupBy("id").agg(
        F.min(F.when(F.col("pd").isNotNull(), F.struct("pd", "pp"))).alias("best"),
        F.lit(True).alias("proposed"),
    )


def _level(state: DataFrame, lists: DataFrame) -> DataFrame:
    """One level on a state with one row per id, including hidden rows for ids only seen as neighbours.

    ``lists`` holds the neighbours (``id, neighbors``) of the ids that have any. A left
    join keeps the state's partitioning by id; only the proposals move.
    """
    p = _proposals(state, lists)
    s = state.join(p, "id", "left")
    own_d = F.col("distance")
    new_d = F.least(own_d, F.col("best.pd"))
    own_parent = F.when(own_d.isNotNull() & (own_d == new_d), F.col("parent"))
    their_parent = F.when(F.col("best.pd") == new_d, F.col("best.pp"))
    own_color = F.when(F.col("color") == "GRAY", F.lit(2)).otherwise(color_rank(F.col("color")))
    proposed = F.coalesce(F.col("proposed"), F.lit(False))
    new_color = F.when(proposed, F.greatest(own_color, F.lit(1))).otherwise(own_color)
    return s.select(
        "id",
        new_d.alias("distance"),
        color_name(new_color).alias("color"),
        F.least(own_parent, their_parent).alias("parent"),
        (F.col("present") | proposed).alias("present"),
    )


def _with_hidden_rows(state: DataFrame) -> DataFrame:
    """Add a hidden row (``present`` false) for every neighbour id without a row of its own.

    Such an id gains a visible row once something proposes to it, exactly as
    a proposal row would; until then it is not part of the result.
    """
    listed = state.select(F.explode("neighbors").alias("id")).distinct()
    hidden = listed.join(state.select("id"), "id", "left_anti").select(
        "id",
        F.array().cast("array<string>").alias("neighbors"),
        F.lit(None).cast("int").alias("distance"),
        F.lit("WHITE").alias("color"),
        F.lit(None).cast("string").alias("parent"),
        F.lit(False).alias("present"),
    )
    return state.select(*STATE_COLUMNS, F.lit(True).alias("present")).unionByName(hidden)


def _visible(state: DataFrame, lists: DataFrame) -> DataFrame:
    """The rows that the search has reached or was given, with their neighbour lists."""
    none = F.array().cast("array<string>")
    rows = state.where("present").join(lists, "id", "left")
    return rows.withColumn("neighbors", F.coalesce("neighbors", none)).select(*STATE_COLUMNS)


def level_path(run_dir: str, level: int) -> str:
    return f"{run_dir}/levels/level-{level:04d}"


def latest_level(spark: SparkSession, run_dir: str) -> int:
    """The latest level whose state text was completely written (-1 when none)."""
    best = -1
    for name in list_dirs(spark, f"{run_dir}/levels"):
        if name.startswith("level-") and path_exists(spark, f"{run_dir}/levels/{name}/_SUCCESS"):
            best = max(best, int(name.split("-")[1]))
    return best


def _table_of(level_folder: str) -> str:
    """Where the table of a level lies whose text is in ``level_folder``."""
    folder, name = level_folder.rsplit("/levels/", 1)
    return f"{folder}/level-tables/{name}"


def complete_level(spark: SparkSession, run_dir: str, level: int) -> str:
    """The complete state folder of a level (a retried level may sit in a sibling folder)."""
    for name in list_dirs(spark, f"{run_dir}/levels"):
        if name.startswith(f"level-{level:04d}") and path_exists(spark, f"{run_dir}/levels/{name}/_SUCCESS"):
            return f"{run_dir}/levels/{name}"
    raise ValueError(f"level {level} has no complete state under {run_dir}")


def run_search(state: DataFrame, run_dir: str, *, first_level: int = 1, max_levels: int | None = None) -> DataFrame:
    """Repeat levels from a merged state until no row is GRAY.

    ``state`` has one row per id (the merge of the input rows). After each
    level the changed columns are checkpointed (keeping their partitioning by id) and the state is
    written as search state text under ``run_dir/levels/level-NNNN``; the
    number of GRAY rows is counted while that text is written and ends the
    loop at zero. If some id or neighbour cannot stand in such text, each level is
    also written as a table, from which the search then resumes. ``max_levels`` stops early, as when a run is interrupted.
    Returns the final state (``id, neighbors, distance, color, parent``).
    """
    spark = state.sparkSession
    work_dir(spark)
    if first_level == 1 and list_dirs(spark, f"{run_dir}/levels"):
        raise ValueError(f"{run_dir} holds another run; resume it or give this one its own folder")
    start = materialize(_with_hidden_rows(state))
    fits = fits_search_state_line(F.col("id"), F.col("neighbors"))
    rows, unfit = start.agg(F.count(F.lit(1)), F.count(F.when(~fits, F.lit(1)))).first()
    partitions = partitions_for(rows, ROWS_PER_PARTITION)
    lists = start.where(F.size("neighbors") > 0).select("id", "neighbors")
    lists = materialize(lists.repartition(partitions, "id"), partitioned=True)
    current = materialize(start.drop("neighbors").repartition(partitions, "id"), partitioned=True)
    gray = current.where(F.col("color") == "GRAY").limit(1).count()
    level = first_level
    done = 0
    while gray > 0 and (max_levels is None or done < max_levels):
        current = materialize(_level(current, lists), partitioned=True, partitions=partitions)
        visible, obs = observe_counts(
            _visible(current, lists),
            f"search-level-{level}",
            gray=F.count(F.when(F.col("color") == "GRAY", F.lit(1))),
        )
        target = fresh_path(spark, level_path(run_dir, level))
        if unfit:
            # written first, so that a complete text always has its table
            visible.write.mode("errorifexists").parquet(_table_of(target))
            visible = spark.read.parquet(_table_of(target))
        write_search_state(visible, target)
        gray = obs.get.get("gray", 0)
        level += 1
        done += 1
    return _visible(current, lists)


def read_state_text(spark: SparkSession, path: str) -> DataFrame:
    """Read search state text written by a run back into rows."""
    text = spark.read.text(path).select(
        F.input_file_name().alias("file"), F.lit(0).cast("long").alias("offset"), F.col("value").alias("line")
    )
    return parse_search_state(text).select(*STATE_COLUMNS)


def resume_search(spark: SparkSession, run_dir: str) -> DataFrame:
    """Continue a stopped search from what its latest complete level has written."""
    last = latest_level(spark, run_dir)
    if last < 0:
        raise ValueError(f"no complete level under {run_dir}")
    folder = complete_level(spark, run_dir, last)
    if path_exists(spark, _table_of(folder)):
        state = spark.read.parquet(_table_of(folder))
    else:
        state = merge_search_state(read_state_text(spark, folder))
    return run_search(state, run_dir, first_level=last + 1)
