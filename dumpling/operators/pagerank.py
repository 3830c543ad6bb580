"""PageRank over ranked directed multigraphs (``title, rank, links``).

One round of the rule, for the node set V (titles with a link list), damping
``d`` and page count ``n``::

    rank'(v) = [v in V] * (1 - d) / n  +  sum over links u -> v of  c * rank(u) / out_degree(u)

with ``c = d / n`` for the project's own rule (``formula="reference"``) and
``c = d`` for the standard rule (Brin and Page, 1998). Repeated links and
self-links count. A link target outside V gets a score but no teleport term
and a NULL link list, and passes nothing on in later rounds.

:func:`run_pagerank` iterates the rule on static tables in the run's folder: the edges are
exploded, salted and stored in buckets once, and each round only shuffles the
ranks (one row per node and salt) and the summed contributions. A run that was
stopped continues from these tables and its last saved round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpling.session import fresh_path, latest_path, list_dirs, partitions_for, path_exists, work_dir
from dumpling.sources.writers import write_ranked_graph

FORMULAS = ("reference", "standard")
# A source's link list is cut into salts of this many entries, so a hub's edges spread over many tasks.
DEFAULT_EDGES_PER_SALT = 65536
# Edges per partition of the static edge table.
EDGES_PER_PARTITION = 2_000_000


def _coefficient(damping: float, n: int, formula: str) -> float:
    if formula not in FORMULAS:
        raise ValueError(f"formula must be one of {FORMULAS}")
    return damping / n if formula == "reference" else damping


def first_line_per_title(rows: DataFrame) -> DataFrame:
    """One node per title: the line with the least ``(file, offset)``. Returns ``title, rank, links``.

    A partial aggregate, so a title repeated on many lines is reduced per task.
    """
    best = F.min_by(F.struct("rank", "links"), F.struct("file", "offset"))
    return rows.groupBy("title").agg(best.alias("_n")).select("title", "_n.rank", "_n.links")


def out_degree(nodes: DataFrame) -> DataFrame:
    """Number of link entries of each node, repeats and self-links included: ``title, out_degree``."""
    return nodes.select("title", F.size("links").cast("bigint").alias("out_degree"))


def rank_contributions(nodes: DataFrame, *, damping: float = 0.85, n: int | None = None,
                       formula: str = "reference") -> DataFrame:
    """The share each link entry passes on: ``src, dst, contribution``."""
    if n is None:
        n = nodes.count()
    coef = _coefficient(damping, n, formula)
    return nodes.select(
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        (F.lit(coef) * F.col("rank") / F.size("links")).alias("contribution"),
    )


def _combine(nodes: DataFrame, sums: DataFrame, teleport: float) -> DataFrame:
    """Nodes get the teleport term plus their sum; other targets get the sum and NULL links."""
    v = nodes.select(F.col("title").alias("_v"), "links")
    s = sums.select(F.col("dst").alias("_d"), "s")
    return v.join(s, F.col("_v") == F.col("_d"), "full_outer").select(
        F.coalesce(F.col("_v"), F.col("_d")).alias("title"),
        F.when(F.col("_v").isNotNull(), F.lit(teleport) + F.coalesce(F.col("s"), F.lit(0.0)))
        .otherwise(F.col("s"))
        .alias("rank"),
        F.col("links"),
    )


def pagerank_step(nodes: DataFrame, *, damping: float = 0.85, n: int | None = None,
                  formula: str = "reference") -> DataFrame:
    """One round of the rule on ``title, rank, links`` (titles unique). Returns ``title, rank, links``."""
    if n is None:
        n = nodes.count()
    sums = rank_contributions(nodes, damping=damping, n=n, formula=formula).groupBy("dst").agg(
        F.sum("contribution").alias("s")
    )
    return _combine(nodes, sums, (1.0 - damping) / n)


def _latest_round(spark: SparkSession, run_dir: str) -> int:
    """Number of the latest round whose ranks are complete (0 when there is none).

    Spark writes the ``_SUCCESS`` marker last, so a round that failed half-way is ignored.
    """
    root = f"{run_dir}/ranks"
    complete = [name for name in list_dirs(spark, root) if path_exists(spark, f"{root}/{name}/_SUCCESS")]
    return max((int(name.split("-")[1]) for name in complete), default=0)


def _save_static_tables(graph: DataFrame, run_dir: str, n: int | None, edges_per_salt: int) -> None:
    """Store what stays the same in all rounds under ``run_dir``.

    ``nodes`` has ``title, links``; ``sources`` the ``n_salts`` that each title's links are cut into, so
    that rounds need not read the links for it; ``edges`` one row per link, in buckets by source and salt;
    ``sizes``, written last, the page count ``n`` and the number of buckets.
    """
    spark = graph.sparkSession

    def save(df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, f"{run_dir}/{name}")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    nodes = save(graph.select("title", "links"), "nodes")
    n_salts = F.ceil(F.size("links") / F.lit(edges_per_salt)).cast("int").alias("n_salts")
    save(nodes.select("title", n_salts), "sources")
    n_nodes, n_edges = nodes.agg(F.count("*"), F.coalesce(F.sum(F.size("links")), F.lit(0))).first()
    buckets = partitions_for(n_edges, EDGES_PER_PARTITION)
    exploded = nodes.select(
        F.col("title").alias("src"),
        F.posexplode("links").alias("i", "dst"),
        (F.lit(1.0) / F.size("links")).alias("inv_degree"),
    )
    edges = exploded.select("src", (F.col("i") / F.lit(edges_per_salt)).cast("int").alias("salt"), "dst", "inv_degree")
    name, path = f"dumpling_edges_{uuid.uuid4().hex}", fresh_path(spark, f"{run_dir}/edges")
    written = edges.repartition(buckets, "src", "salt").write.format("parquet").bucketBy(buckets, "src", "salt")
    written.option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    save(spark.createDataFrame([(n_nodes if n is None else n, buckets)], "n long, buckets int"), "sizes")


@contextmanager
def _stored_edges(spark: SparkSession, run_dir: str, buckets: int) -> Iterator[DataFrame]:
    """The stored edges as a table that Spark knows to be in buckets, so that joins do not shuffle it.

    Its name in the catalogue lasts as long as the rounds run; the files stay.
    """
    name, path = f"dumpling_edges_{uuid.uuid4().hex}", latest_path(spark, f"{run_dir}/edges")
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} (src STRING, salt INT, dst STRING, inv_degree DOUBLE) USING parquet "
        f"CLUSTERED BY (src, salt) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _contributions(edges: DataFrame, ranks: DataFrame, sources: DataFrame, buckets: int, coef: float) -> DataFrame:
    """What each link passes on in a round: ``dst, c``. Only the ranks are shuffled, one row for each salt."""
    salted = ranks.join(sources.where("n_salts > 0"), "title").select(
        F.col("title").alias("src"), F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"), "rank"
    )
    return edges.join(salted.repartition(buckets, "src", "salt"), ["src", "salt"]).select(
        "dst", (F.lit(coef) * F.col("rank") * F.col("inv_degree")).alias("c")
    )


def _run_rounds(
    spark: SparkSession, run_dir: str, ranks: DataFrame, first_round: int, rounds: int, damping: float, formula: str, snapshots: str
) -> DataFrame:
    """Run the rounds on the stored tables, starting from ``title, rank``; returns the last round."""
    nodes, sources, sizes = (spark.read.parquet(latest_path(spark, f"{run_dir}/{name}")) for name in ("nodes", "sources", "sizes"))
    n, buckets = sizes.first()
    coef, teleport = _coefficient(damping, n, formula), (1.0 - damping) / n
    result = None
    with _stored_edges(spark, run_dir, buckets) as edges:
        for r in range(first_round, rounds + 1):
            sums = _contributions(edges, ranks, sources, buckets, coef).groupBy("dst").agg(F.sum("c").alias("s"))
            scored = sources.join(sums, sources["title"] == sums["dst"], "full_outer").select(
                F.coalesce(F.col("title"), F.col("dst")).alias("title"),
                F.when(F.col("title").isNotNull(), F.lit(teleport) + F.coalesce(F.col("s"), F.lit(0.0)))
                .otherwise(F.col("s"))
                .alias("rank"),
                F.col("title").isNotNull().alias("is_node"),
            )
            round_path = fresh_path(spark, f"{run_dir}/ranks/round-{r:04d}")
            scored.write.mode("errorifexists").parquet(round_path)
            scored = spark.read.parquet(round_path)
            result = _with_links(scored, nodes)
            if snapshots == "adjacency":
                write_ranked_graph(result, fresh_path(spark, f"{run_dir}/snapshots/round-{r:04d}"))
            ranks = scored.where("is_node").select("title", "rank")
    if result is None:
        raise ValueError("no rounds to run")
    return result


def _with_links(scored: DataFrame, nodes: DataFrame) -> DataFrame:
    return scored.join(nodes, "title", "left").select("title", "rank", "links")


def run_pagerank(
    graph: DataFrame,
    run_dir: str,
    *,
    rounds: int = 20,
    damping: float = 0.85,
    n: int | None = None,
    formula: str = "reference",
    snapshots: str = "adjacency",
    edges_per_salt: int = DEFAULT_EDGES_PER_SALT,
) -> DataFrame:
    """Run ``rounds`` rounds of the rule on ``graph`` and return the last one.

    ``graph`` has one row per node (``title, rank, links``); rows with NULL
    links are ignored, as targets without a line never pass rank on. Each
    round's scores are saved as Parquet under ``run_dir/ranks`` (which cuts
    the lineage) and, with ``snapshots="adjacency"``, as adjacency text under
    ``run_dir/snapshots/round-NNNN``. A failing round raises.
    """
    spark = graph.sparkSession
    work_dir(spark)
    if list_dirs(spark, f"{run_dir}/ranks"):
        raise ValueError(f"{run_dir} holds another run; resume it or give this one its own folder")
    graph = graph.where(F.col("links").isNotNull())
    _save_static_tables(graph, run_dir, n, edges_per_salt)
    return _run_rounds(spark, run_dir, graph.select("title", "rank"), 1, rounds, damping, formula, snapshots)


def resume_pagerank(
    spark: SparkSession, run_dir: str, *, rounds: int = 20, damping: float = 0.85, formula: str = "reference", snapshots: str = "adjacency"
) -> DataFrame:
    """Finish a run from what it saved: its static tables and its latest complete round.

    The edges are not shuffled again, ``n`` stays that of the original node set, and rounds
    continue from the saved one's number. The result is that of an uninterrupted run, whatever the names.
    """
    last = _latest_round(spark, run_dir)
    if last == 0:
        raise ValueError(f"no complete round under {run_dir}")
    scored = spark.read.parquet(latest_path(spark, f"{run_dir}/ranks/round-{last:04d}"))
    if last >= rounds:
        return _with_links(scored, spark.read.parquet(latest_path(spark, f"{run_dir}/nodes")))
    return _run_rounds(spark, run_dir, scored.where("is_node").select("title", "rank"), last + 1, rounds, damping, formula, snapshots)
