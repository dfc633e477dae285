"""Training samples for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by the checksum of the id, is kept for testing and never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, of_class: tuple[int, int],
                    max_chars: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``of_class[0]`` and ``of_class[1]`` documents of the two classes, chosen
    by a hash of the id.

    Held-out documents, null labels and texts that are null, empty or longer than ``max_chars`` are left
    out, so that the sample fits the driver: at most ``sum(of_class) * max_chars`` characters.
    """
    rated = labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = None
    for value in (0, 1):
        part = rated.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(of_class[value])
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select("doc_id", "text").where(F.length("text").between(1, max_chars))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect())
    rows.sort(key=lambda r: (r.doc_id, r.label, r.text))
    return [r.text for r in rows], [r.label for r in rows]
