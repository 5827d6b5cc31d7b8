"""Bounded samples of labelled documents, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a text that go into a sample, which bounds the driver's memory.
LONGEST = 20_000
#: Labels whose rows are thinned out before they are ranked. Rarer ones are ranked whole.
THINNED = 1000


def draw_labelled(docs: DataFrame, labels: DataFrame, label: str, most: int, id: str = "doc_id",
                  text: str = "text") -> tuple[list[str], list]:
    """Texts and labels of at most ``most`` documents for each value of ``label``.

    ``labels`` holds ``id`` and ``label``; an id with several labels counts with the
    largest, and one with several texts with the smallest. Documents are drawn by a hash of
    their id, so the same tables give the same sample. Null labels, null ids, and texts that
    are null or empty are left out; of longer texts the first ``LONGEST`` characters count.
    Only the drawn ids are joined to the texts.
    """
    one = (labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
           .groupBy(F.col(id).alias("_id")).agg(F.max(label).alias("_label")))
    # A cut by the hash leaves about twice the wanted rows of each frequent label before any row moves to its label's task.
    sizes = one.groupBy("_label").count().where(F.col("count") > 2 * most + 50)
    largest = sizes.orderBy(F.desc("count"), "_label").limit(THINNED).collect()
    share = F.lit(1.0)
    if largest:
        shares = F.create_map(*(F.lit(v) for r in largest for v in (r["_label"], (2 * most + 50) / r["count"])))
        share = F.coalesce(shares[F.col("_label")], share)
    chance = F.pmod(F.xxhash64("_id"), F.lit(1 << 40)) / float(1 << 40)
    order = Window.partitionBy("_label").orderBy(chance, "_id")
    drawn = (one.where(chance < share).withColumn("_rank", F.row_number().over(order))
             .where(F.col("_rank") <= most).select("_id", "_label"))
    rows = (docs.where(F.length(text) > 0).join(F.broadcast(drawn), F.col(id) == F.col("_id"))
            .groupBy("_id", F.col("_label").alias("label")).agg(F.min(F.substring(text, 1, LONGEST)).alias("text"))
            .collect())
    rows.sort(key=lambda r: (str(r.label), r.text))
    return [r.text for r in rows], [r.label for r in rows]
