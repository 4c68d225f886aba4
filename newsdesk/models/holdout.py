"""Train/test split of labelled records, so that models are evaluated on unseen data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
TEST_SPLIT_MODULUS = 5


def with_split_role(df: DataFrame, label: Column, unlabelled_role: str) -> DataFrame:
    """Add ``role``: ``unlabelled_role`` if ``label`` is null, else test or train by record id."""
    role = (
        F.when(label.isNull(), unlabelled_role)
        .when(F.col("record_id") % TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )
    return df.withColumn("role", role)


def filter_by_role(df: DataFrame, role: str) -> DataFrame:
    """Return the rows that ``with_split_role`` assigned to ``role``."""
    return df.where(F.col("role") == role)
