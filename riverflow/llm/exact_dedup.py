"""Exact duplicates of whole texts, with frequent texts removed before the shuffle.

A Misra-Gries sketch (Spark's ``approx_top_k``) names the digests that may be frequent. Their exact
counts are then taken in one aggregation, and these few winners are broadcast: copies of a frequent text
are settled where they lie. Only digests outside the sketch are shuffled, so no key of that shuffle is
large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverflow.session import materialize, prepare

#: Frequent digests that are broadcast, at most; a row of them takes about 100 bytes.
FREQUENT = 1000
#: Counters of the sketch. A digest that holds more than about 4 / COUNTERS of the rows cannot be missed.
COUNTERS = 8192


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; a null text counts as empty. The row with the largest id stays.
    Rows without an id stay only if no copy has one, and repeated rows of one id share its fate. An empty
    table gives an empty result; other columns are not read.
    """
    digests = materialize(
        docs.select(F.col(id_col).alias("doc_id"),
                    F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256")),
        "text-digests")
    candidates = digests.agg(
        F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("top")
    ).select(F.explode("top.item").alias("text_sha256"))
    totals = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = materialize(
        digests.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(*totals),
        "frequent-digests")

    frequent = digests.join(F.broadcast(winners), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", *[total.over(same_text).alias(name) for total, name in
                                   ((F.max("doc_id"), "keep_id"), (F.count(F.lit(1)), "group_size"))])
    return frequent.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row with a larger doc_id holds; all columns stay."""
    dropped = label_copies(docs).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("dropped_id")), "left_anti").select("row.*")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Label the exact copies among all documents."""
    prepare(spark)
    return label_copies(spark.read.parquet(f"{root}/documents.parquet"))


#: What ``exact_copies`` returns.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
