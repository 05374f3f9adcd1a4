"""Reading the raw record tables and writing result tables."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

EXAM_TABLE = "exam_results"
PLACEMENT_TABLE = "placements"
FACULTY_TABLE = "faculty_reviews"
QUESTION_TABLE = "questions"
UPLOAD_TABLE = "upload_files"

# Session setting that names the folder for written result tables. When it
# is unset, results go to a folder under the session's checkpoint folder.
OUTPUT_DIR_CONF = "spark.campus.output.dir"


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a record table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw record tables: exams, placements and faculty reviews."""
    return (
        read_table(spark, data_dir, EXAM_TABLE),
        read_table(spark, data_dir, PLACEMENT_TABLE),
        read_table(spark, data_dir, FACULTY_TABLE),
    )


def output_root(spark: SparkSession) -> str:
    """Folder for written result tables, shared by all executors.

    In order: the ``spark.campus.output.dir`` setting, a folder under the
    session's checkpoint folder, or one under its warehouse folder.
    """
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/campus-output"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/campus-output"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the output root."""
    started = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_root(spark)}/{name}/run-{started}-{uuid.uuid4().hex[:8]}"


def write_result(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result table to a folder of its own and return the written rows.

    Earlier results stay as they are, so whoever reads them can go on, and a
    write that fails changes nothing. ``latest_result`` finds the newest one.
    """
    return write_and_reload(spark, df, fresh_output_dir(spark, name), partition_by)


def latest_result(spark: SparkSession, name: str) -> DataFrame:
    """The newest result that was written completely under ``name``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{output_root(spark)}/{name}/run-*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    complete = sorted(str(f.getPath().getParent()) for f in files or [])
    if not complete:
        raise FileNotFoundError(f"no result {name} under {output_root(spark)}")
    return spark.read.parquet(complete[-1])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet, replacing what was at ``path``; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and read it back, cutting the lineage at a durable table."""
    write_table(df, path, partition_by)
    # With the schema given, a partitioned write of no rows can be read back too.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate tables; only for folders that the same run has made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small shared intermediate once and cut its lineage.

    Many metrics are read off one fact summary; without a boundary, each
    branch of a union would rescan the raw table (Catalyst pushes each
    branch's filter into its own aggregate). The summary is checkpointed to
    the session's shared checkpoint folder, or, when the session names none,
    written as a table under the output root and read back.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return write_and_reload(spark, df, fresh_output_dir(spark, "materialized"))
