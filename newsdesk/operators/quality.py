"""Data quality profiling of a feed before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.dates import is_late
from newsdesk.operators.articles import with_publish_date


def profile_feed_quality(records: DataFrame) -> DataFrame:
    """Count received records, records a load would drop, and other issues per delivery month.

    A record is redelivered if its link also appears with a smaller ``record_id``. The count is
    derived by subtracting first deliveries from records with a link, which avoids comparing
    records that share a link with each other.
    """
    dated = with_publish_date(records).withColumn(
        "month_end", F.last_day("received_at")
    )
    has_valid_date = F.col("publish_date").isNotNull()
    has_link = F.col("link").isNotNull()
    monthly = dated.groupBy("month_end").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("date_text").isNull()).alias("missing_dates"),
        F.count_if(F.col("date_text").isNotNull() & ~has_valid_date).alias("bad_dates"),
        F.count_if(has_valid_date).alias("kept"),
        F.count_if(has_valid_date & F.col("category").isNull()).alias("no_category"),
        F.count_if(has_valid_date & (F.coalesce("headline", F.lit("")) == "")).alias(
            "no_headline"
        ),
        F.count_if(is_late(F.col("publish_date"), F.col("received_at"))).alias("late"),
        F.count_if(has_valid_date & has_link).alias("linked"),
    )
    first_deliveries = (
        dated.where(has_link)
        .groupBy("link")
        .agg(
            F.min_by(F.when(has_valid_date, F.col("month_end")), "record_id").alias(
                "month_end"
            )
        )
        .groupBy("month_end")
        .agg(F.count("*").alias("firsts"))
    )
    return (
        monthly.join(first_deliveries, "month_end", "left")
        .withColumn("redelivered", F.col("linked") - F.coalesce("firsts", F.lit(0)))
        .drop("linked", "firsts")
    )
