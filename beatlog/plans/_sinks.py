"""How jobs hand back results they also write to files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from beatlog.sources.files import checkpointed, read_csv_text, run_folder, write_csv_single, write_tuples


def csv_round_trip(spark: SparkSession, result: DataFrame, name: str, out: str | None,
                   mode: str = "errorifexists", order: list[Column] | None = None) -> DataFrame:
    """Write ``result`` as one headed CSV file and return what was written, typed as ``result``.

    ``out=None`` picks a new folder under the shared checkpoint folder. Reading
    the file back means the caller sees exactly the stored rows, and the job's
    upstream work runs once.
    """
    path = out or run_folder(spark, name)
    write_csv_single(result, path, mode=mode, order=order)
    return read_csv_text(spark, path, schema=result.schema)


def tuple_text(spark: SparkSession, result: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write ``result`` as one text file of tuples and return the same rows.

    The (small, final) result is checkpointed to the shared folder first, so
    the file and the returned DataFrame come from one computation and survive
    the loss of an executor.
    """
    path = out or run_folder(spark, name)
    kept = checkpointed(result)
    write_tuples(kept, path)
    return kept
