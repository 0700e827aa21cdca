"""Exact duplicates of documents, found through an extendible-hash index on shared files.

Texts are posted under a 64-bit hash key. A directory gives every key its
bucket: it starts with one bucket and doubles, splitting each bucket that
holds too many keys by one more leading bit. Every text is sent to the bucket
that the directory names, and compared only there. Copies are combined before
they are shuffled, so a text that makes up a third of all rows costs each task
one row. The task that owns a key compares the texts behind it byte by byte;
texts that only share the key stay apart in one chain. The finished index holds
no texts and lies in the shared folder, each bucket together; a document is
looked up in its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatlog.sources.files import stored
from beatlog.sources.tables import read_table

# The directory has at most 2 ** DIRECTORY_BITS slots, so it can be broadcast.
DIRECTORY_BITS = 14


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS)


def directory(keys: DataFrame, bucket_keys: int) -> DataFrame:
    """``slot, bucket`` for each used slot of the full directory over the ``key`` column of ``keys``.

    ``bucket`` is the first slot of the widest bucket around the slot that holds
    at most ``bucket_keys`` keys, or the slot itself at the full depth. One task
    does that, as there are at most 2 ** DIRECTORY_BITS counts.
    """
    sizes = keys.groupBy(_slot(F.col("key")).alias("slot")).agg(F.approx_count_distinct("key").alias("n")).coalesce(1)
    bucket = F.col("slot")
    for depth in reversed(range(DIRECTORY_BITS)):
        shift = DIRECTORY_BITS - depth
        first = F.shiftleft(F.shiftrightunsigned("slot", shift), shift)
        sizes = sizes.withColumn(f"n{depth}", F.sum("n").over(Window.partitionBy(first)))
        bucket = F.when(F.col(f"n{depth}") <= bucket_keys, first).otherwise(bucket)
    return sizes.select("slot", bucket.alias("bucket"))


def _in_buckets(documents: DataFrame, key: str, bucket_keys: int) -> DataFrame:
    """``documents`` with the column ``_bucket``, which the directory over their column ``key`` gives them."""
    slots = stored(directory(documents.select(F.col(key).alias("key")), bucket_keys), "copy-directory")
    return (documents.withColumn("_slot", _slot(F.col(key)))
            .join(F.broadcast(slots.toDF("_slot", "_bucket")), "_slot").drop("_slot"))


def find_exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      bucket_keys: int = 1 << 16) -> DataFrame:
    """One row per document: which document of the same text stays.

    Columns: ``doc_id``, ``keep_id`` (the largest id of that text),
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the UTF-8
    text). A null text counts as the empty text. A repeated row counts each
    time and is returned each time; an id that is null never wins over another
    one. Other columns of ``documents`` are ignored; no documents give no rows.
    """
    docs = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = _in_buckets(docs.withColumn("key", F.xxhash64("text")), "key", bucket_keys)
    entries = (docs.groupBy("_bucket", "key", "text")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("_bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
               .repartition("_bucket").sortWithinPartitions("_bucket", "key"))
    index = stored(entries, "copy-index")
    members = docs.select("doc_id", "_bucket", "key", F.sha2("text", 256).alias("text_sha256"))
    return (members.join(index, ["_bucket", "key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(documents: DataFrame, text_col: str = "text", bucket_keys: int = 1 << 16) -> DataFrame:
    """``documents`` with one row for each text, that with the largest first column (the id); all columns stay.

    The rows come straight from the tasks that compare the texts of a bucket.
    Equal ids are decided by the next columns, which must be orderable. Null and
    empty texts are the same text.
    """
    rest = [f"`{c}`" for c in documents.columns]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.xxhash64(text).alias("_key"), text.alias("_text"), F.struct(
        *[F.col(c) for c in rest if c != f"`{text_col}`"], F.col(text_col).isNotNull().alias("_given")).alias("_row"))
    return (_in_buckets(rows, "_key", bucket_keys).groupBy("_bucket", "_key", "_text").agg(F.max("_row").alias("_row"))
            .select(*[F.when(F.col("_row._given"), F.col("_text")).alias(text_col) if c == f"`{text_col}`"
                      else F.col(f"_row.{c}") for c in rest]))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which of each group of equal texts in ``documents`` stays."""
    return find_exact_copies(read_table(spark, base, "documents"))
