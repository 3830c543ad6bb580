"""Plumbing shared by the jobs: output folders, materialised tables and run reports."""

from __future__ import annotations

import json
import logging
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dumpling.session import fresh_path, new_output_dir

log = logging.getLogger("dumpling")


def output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """The job's output folder: the one given, or a fresh one under the work folder."""
    return output_dir.rstrip("/") if output_dir else new_output_dir(spark, job)


def new_run(out: str) -> str:
    """A folder for one run of an iterative job, so that a restart never meets another run's state.

    Names sort by the time at which the runs began.
    """
    return f"{out}/run-{time.time_ns():020d}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (or an unused sibling) and return the written table.

    Later steps read the saved rows once instead of recomputing them; nothing
    that already exists is replaced.
    """
    target = fresh_path(df.sparkSession, path)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def observe_counts(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics that Spark fills in while the next action runs.

    Counts come from the same pass that writes the output, not a second scan.
    """
    obs = Observation(name)
    if not metrics:
        metrics = {"rows": F.count(F.lit(1))}
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def write_report(spark: SparkSession, path: str, metrics: dict) -> dict:
    """Log a job's figures and store them as one JSON line beside its outputs."""
    clean = {k: (v if isinstance(v, (int, float, str, bool)) or v is None else str(v)) for k, v in metrics.items()}
    log.info("%s %s", path, json.dumps(clean, sort_keys=True))
    spark.createDataFrame([(json.dumps(clean, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(fresh_path(spark, path))
    return clean


def read_report(spark: SparkSession, path: str) -> dict:
    """Read back a report written by :func:`write_report`."""
    rows = spark.read.text(path).collect()
    return json.loads(rows[0][0]) if rows else {}
