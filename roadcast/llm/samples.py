"""Bounded training samples in which every label has its part."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONG_TEXT = 64 << 10


def balanced_sample(texts: DataFrame, a_label: int, n_bytes: int) -> DataFrame:
    """Up to ``a_label`` texts of each label, about ``n_bytes`` in all, from ``id``, ``text`` and ``label``.

    Labels share the bytes equally, and what one of them doesn't need goes to the others. Texts are taken in order
    of a hash of their ids; those above 64 KB come after all shorter ones of their label, the shortest first.
    Every label keeps its first text, whatever its size. ``place`` counts the texts of a label from 1.
    """
    size = F.octet_length("text").cast("long")
    in_label = Window.partitionBy("label").orderBy(F.greatest(size, F.lit(LONG_TEXT)), F.xxhash64("id"), "id", "text")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    ranked = texts.select("text", "label", size.alias("size"), F.row_number().over(in_label).alias("place"),
                          F.sum(size).over(in_label.rowsBetween(*so_far)).alias("reach")).where(F.col("place") <= a_label)
    # the labels' running totals grow side by side, so no label can use up the bytes before another
    total = F.sum("size").over(Window.orderBy("reach", "label", "place").rowsBetween(*so_far))
    return (ranked.withColumn("total", total).where((F.col("total") <= n_bytes) | (F.col("place") == 1))
            .select("text", "label", "place"))
