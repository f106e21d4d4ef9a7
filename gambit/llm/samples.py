"""Bounded samples of documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1_000_000


def about(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of the rows (all, if fewer), chosen by a hash of ``key``."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(PARTS)) < int(share * PARTS) + (share == 1.0))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``docs`` rows with a ``label`` of 0 or 1, for about ``size`` of the labelled ids.

    The chosen ids are few, so they are broadcast and the documents are not shuffled.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).alias("_label"))
    few = F.broadcast(about(known, "_id", size))
    return docs.join(few, docs.doc_id == F.col("_id")).drop("_id")
