"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id", text: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and labels (0 or 1) of up to ``most`` rows, chosen by a hash of their id.

    Rows without a label or a text are left out. The ids are chosen first, so
    only the texts of the sample leave the executors.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).dropDuplicates(["_id"])
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(most)
    # At most ``most`` pairs of numbers, so they fit every executor.
    rows = documents.where(F.col(text).isNotNull()).join(F.broadcast(chosen), F.col(doc_id) == F.col("_id"))
    table = rows.select("_id", F.col(text).alias("_text"), "_label").toArrow().sort_by("_id")
    return table["_text"].cast(pa.large_string()).combine_chunks(), table["_label"].to_numpy()
