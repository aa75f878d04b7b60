"""Table, CSV and JSON writers.

Writers overwrite by default, so a re-run replaces its output instead of adding a second copy,
and count the rows they write with an observation collected during the write itself (no second
pass over the data). An empty result replaces earlier output like any other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roomrates.sources.tables import CSV_HEADERS, RAW_COLUMNS


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    single_file: bool = False,
    sort_by: list[str] | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Write ``df`` as Parquet and return the rows written; an empty frame writes an empty table.

    ``single_file`` gathers the table into one file, which suits only small results such as
    per-cluster tables; large tables keep their partitioning.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    out, obs = _observed(out)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_csv_extract(df: DataFrame, table: str, path: str, mode: str = "overwrite") -> int:
    """Write a raw extract as CSV with its original header line and no index column.

    A table without a known layout keeps its own column names. Values holding a comma, quote or line
    break are quoted, and so is empty text, which tells it from NULL. Returns the rows written.
    """
    columns, headers = RAW_COLUMNS.get(table, df.columns), CSV_HEADERS.get(table, df.columns)
    out = df.select(*[df[f"`{c}`"].cast("string").alias(h) for c, h in zip(columns, headers)])
    out, obs = _observed(out)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", ",")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return int(obs.get["rows"])


def write_json_documents(df: DataFrame, document: str, path: str, mode: str = "overwrite") -> int:
    """Write the struct column ``document`` as one JSON object per row, NULL fields included, and
    return the rows written."""
    out, obs = _observed(df.select(f"{document}.*"))
    out.write.mode(mode).option("ignoreNullFields", False).json(path)
    return int(obs.get["rows"])


def require_checkpoint_dir(df: DataFrame) -> None:
    """Make sure the session has a checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode session without
    one (a single machine, as in tests) gets a fresh private folder; on a cluster the setting
    must name a shared folder, so its absence is an error.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return
    configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomrates-checkpoints-"))
        return
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before running this job")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the session's shared checkpoint folder."""
    require_checkpoint_dir(spark.range(0))
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/roomrates-runs/{name}-{uuid.uuid4().hex}"
