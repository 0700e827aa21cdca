"""File sinks and text sources used by the jobs.

Result folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor and the Spark driver see the
same files; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options for exact round trips: keep surrounding spaces, quote as needed,
# allow quoted line breaks. Nothing between two commas is NULL and "" is the
# empty text; for that, the reader's word for NULL is one that no file has.
_CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "escape": '"'}
_CSV_READ = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\x01NULL\x01"}


def shared_folder(spark: SparkSession, folder: str | None = None) -> str:
    """The folder that the Spark driver and all executors share; also used for checkpoints from then on.

    It is ``folder`` if given, else the setting ``spark.checkpoint.dir``, else
    the context's checkpoint folder. In local mode, where one process does all
    the work, a folder under the warehouse serves when none of them is set; on
    a cluster that is an error, because executors would not see each other's
    files.
    """
    context = spark.sparkContext
    folder = folder or spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_beatlog"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder.rstrip("/") + "/rdd")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{shared_folder(spark)}/beatlog-runs/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor loses nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder, and read back.

    Smaller on disk than a checkpoint, and later reads load only the columns
    that they use. The table stays until the shared folder is cleared.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 0) -> None:
    """Write ``df`` as headed CSV files, one per partition or, if given, per ``rows_per_file`` rows of one."""
    df.write.mode(mode).options(**_CSV_WRITE).option("maxRecordsPerFile", rows_per_file).csv(path)


def write_csv_single(df: DataFrame, path: str, mode: str = "errorifexists",
                     order: list[Column] | None = None) -> None:
    """Write ``df`` as one CSV file with a header.

    ``mode="errorifexists"`` fails when ``path`` exists; ``"overwrite"``
    replaces it. The upstream stages keep their parallelism: only the final,
    already small result is moved into one partition, and ``order`` sorts it
    there.
    """
    single = df.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    write_csv(single, path, mode)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                  infer: bool = False, sep: str = ",", header: bool = True, line_breaks: bool = True) -> DataFrame:
    """Read delimited text files.

    By default the files have a header and every column is text. ``schema``
    declares the columns instead (required for headerless files such as a
    space-delimited code list); ``infer=True`` samples the data for types,
    which costs an extra pass and turns codes like ``0416`` into numbers, so
    declare ZIP codes and codes as strings. Without ``line_breaks`` in quoted
    values, many tasks can share one large file; with them, one task reads it.
    """
    reader = spark.read.options(**_CSV_READ).option("header", str(header).lower()).option("sep", sep).option("multiLine", str(line_breaks).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Do quoted values of these CSV files hold line breaks? If not, many tasks can share a file.

    A line with an odd number of quotes ends within a value. Lines of nothing but white space count too, since only
    reading with ``line_breaks`` keeps them.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not read_text_lines(spark, path).where((quotes % 2 == 1) | F.col("value").rlike(r"^[\x00-\x20]+$")).isEmpty()


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``value`` row per line, line text unchanged."""
    return spark.read.text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table, replacing ``path`` by default."""
    df.write.mode(mode).parquet(path)


def _tuple_field(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        text = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), "'", r"\\'")
        shown = F.concat(F.lit("'"), text, F.lit("'"))
    else:
        shown = c.cast("string")
    return F.coalesce(shown, F.lit("None"))


def tuple_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row, laid out like a Python tuple: ``('a', 1)``."""
    parts = [_tuple_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    inner = F.concat_ws(", ", *parts)
    if len(parts) == 1:
        inner = F.concat(inner, F.lit(","))
    return df.select(F.concat(F.lit("("), inner, F.lit(")")).alias("value"))


def write_tuples(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as one text file, one tuple per line, in the order of ``df``.

    Call it on a small, final result; ``coalesce(1)`` keeps the row order of an
    already sorted DataFrame.
    """
    tuple_lines(df).coalesce(1).write.mode(mode).text(path)
