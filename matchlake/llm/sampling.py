"""Bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Half the range of a 64-bit hash.
_HALF = float(1 << 63)


def fold(key: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of ``key`` as text: which of ``folds`` parts a row is in."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def hashed_sample(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About ``about`` rows (all, if there are fewer), chosen by a hash of ``key``.

    The same rows are chosen on every run, whatever the partitioning. The
    number kept has the mean ``about`` and a spread of its square root.
    """
    total = rows.count()
    if total <= about:
        return rows
    return rows.where(F.xxhash64(F.col(key), F.lit("sample")) / F.lit(_HALF) < 2.0 * about / total - 1.0)


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, about: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) for about ``about`` of the labels, chosen by a hash of ``key``.

    The chosen labels are few, so the texts stay where they are and the labels
    are sent to them. A key with contrary labels is left out; nulls are ignored.
    """
    one = labels.select(F.col(key).alias("labelled key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    one = hashed_sample(one.where(F.col("labelled key").isNotNull()), "labelled key", about)
    one = one.groupBy("labelled key").agg(F.min("label").alias("label"), F.max("label").alias("most")).where("label = most")
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    return rows.join(F.broadcast(one.drop("most")), F.col("key") == F.col("labelled key")).select("text", "label")
