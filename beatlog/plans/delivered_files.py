"""Loading of delivered text files: without a header against a declared schema, or without any declared columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlog.sources.files import has_line_breaks, read_csv_text, read_text_lines, run_folder, stored, write_parquet

# How NULL is written in files without a header.
NULL_FIELD = r"\N"

_WHOLE = r"^(0|-?[1-9][0-9]*)$"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"
_EXPORTED = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)$"


def exported_moment(c: Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM/PM`` as a timestamp without time zone; NULL for anything else."""
    iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2), F.substring(c, 11, 9))
    moment, twelve, half = F.when(c.rlike(_EXPORTED), iso).try_cast("timestamp_ntz"), F.substring(c, 12, 2) == "12", F.expr("interval '12' hour")
    return (F.when(c.endswith("AM") & twelve, moment - half).when(c.endswith("PM") & ~twelve, moment + half).otherwise(moment))


def _typed(c: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return c
    if isinstance(kind, T.TimestampNTZType):
        return exported_moment(c)
    shape = r"^-?[0-9]+$" if isinstance(kind, T.IntegralType) else r"^-?([0-9]+(\.[0-9]*)?([eE]-?[0-9]+)?|Infinity)$|^NaN$"
    return F.when(c.rlike(shape), c.try_cast(kind))


def load_headerless_files(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|",
                          rejected: str | None = None) -> DataFrame:
    """The lines of ``path`` that fit ``schema``, as typed rows; all others go unchanged to the text table ``rejected``.

    A line fits if it has one field for each column, and each is ``\\N`` (NULL) or
    a value of its type. Timestamps are written as MM/dd/yyyy hh:mm:ss AM/PM.
    Text stays as it is: nothing is unquoted or trimmed, and empty text isn't NULL.
    Every line is parsed once; both results are read from what that leaves.
    """
    escaped = "".join(c if c.isalnum() else "\\" + c for c in sep)
    texts = F.transform(F.split("value", escaped, -1), lambda t: F.when(t != NULL_FIELD, t))
    lines = read_text_lines(spark, path).select("value", texts.alias("texts"))
    values = [_typed(F.get("texts", F.lit(i)), f.dataType).alias(f"v{i}") for i, f in enumerate(schema)]
    filled = F.size(F.filter("texts", lambda t: t.isNotNull()))
    # Counting what is filled and what could be read avoids a filter, which would split each line again for every column.
    lines = lines.select("value", F.size("texts").alias("fields"), filled.alias("filled"), *values)
    read = reduce(lambda a, b: a + b, [F.col(f"v{i}").isNotNull().cast("int") for i in range(len(schema))])
    fits = (F.col("fields") == len(schema)) & (F.col("filled") == read)
    row = F.struct(*[F.col(f"v{i}").alias(f.name) for i, f in enumerate(schema)])
    parsed = stored(lines.select(F.when(fits, row).alias("row"), F.when(~fits, F.col("value")).alias("value")), "parsed-lines")
    write_parquet(parsed.where("row is null").select("value"), rejected or run_folder(spark, "rejected-lines"))
    return parsed.where("row is not null").select("row.*")


def _fitting(c: Column) -> dict[str, Column]:
    """For each type but text, in order of preference: is this value of that type?"""
    whole = c.rlike(_WHOLE)
    return {"bigint": whole & c.try_cast("bigint").isNotNull(),
            "double": c.rlike(_NUMBER) & (~whole | c.try_cast("bigint").isNotNull()),
            "date": c.rlike(_DAY) & c.try_cast("date").isNotNull(),
            "timestamp": c.rlike(_MOMENT) & c.try_cast("timestamp_ntz").isNotNull()}


def ingest_undeclared_files(spark: SparkSession, files: dict[str, str], out: str | None = None) -> DataFrame:
    """Convert comma-separated files with a header to Parquet tables ``<out>/<name>.parquet``, finding out the types.

    A column gets the first of bigint, double, date and timestamp that all its
    values fit, else it stays text. Codes with leading zeros, whole numbers beyond
    64 bits and values with white space around them are text. Returns ``source,
    column_name, type, filled`` (values that aren't NULL) for all columns.
    """
    target, report = (out or run_folder(spark, "undeclared-files")).rstrip("/"), []
    for name, path in files.items():
        text = read_csv_text(spark, path, line_breaks=has_line_breaks(spark, path))
        names = text.columns
        text = text.toDF(*[f"c{i}" for i in range(len(names))])
        checks = [F.count(c).alias(f"{c}_filled") for c in text.columns]
        checks += [F.bool_and(F.when(F.col(c).isNotNull(), fits)).alias(f"{c}_{kind}") for c in text.columns for kind, fits in _fitting(F.col(c)).items()]
        found, columns = text.agg(*checks).first(), []
        for c, column in zip(text.columns, names):
            kind = next((k for k in ("bigint", "double", "date", "timestamp") if found[f"{c}_{k}"]), "string")
            columns.append(F.col(c).cast("timestamp_ntz" if kind == "timestamp" else kind).alias(column))
            report.append((name, column, kind, found[f"{c}_filled"]))
        write_parquet(text.select(*columns), f"{target}/{name}.parquet")
    return spark.createDataFrame(report, "source string, column_name string, type string, filled long")
