"""Article version history, built from delivered records and subsequent publisher edits.

Articles are keyed by link, so records and edits with a null link are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.dates import parse_publish_date
from newsdesk.operators.ranking import latest_per_key, with_lag_lead

WITHDRAW = "withdraw"
CONTENT_COLUMNS = ("headline", "category", "date_text")
EDIT_ORDER = ("edited_at", "edit_id")

# Skew threshold: the history of a link with more edits than this is split across tasks.
MAX_EDITS_PER_TASK = 100_000


def get_initial_versions(
    records: DataFrame, content_cols: tuple[str, ...] = CONTENT_COLUMNS
) -> DataFrame:
    """Return ``content_cols`` from the latest delivered record for each link."""
    keyed_records = records.where(F.col("link").isNotNull()).select(
        "link", "record_id", *content_cols
    )
    return latest_per_key(keyed_records, "link", ["record_id"]).drop("record_id")


def edits_to_versions(
    edits: DataFrame, content_cols: tuple[str, ...] = CONTENT_COLUMNS
) -> DataFrame:
    """Convert each edit to a version. Content columns are null for ``withdrawn`` versions."""
    is_withdrawn = F.col("edit_kind") == WITHDRAW
    return edits.where(F.col("link").isNotNull()).select(
        "link",
        *EDIT_ORDER,
        is_withdrawn.alias("withdrawn"),
        *(F.when(~is_withdrawn, F.col(name)).alias(name) for name in content_cols),
    )


def get_latest_edits(
    edits: DataFrame, content_cols: tuple[str, ...] = CONTENT_COLUMNS
) -> DataFrame:
    """Return the version produced by each link's latest edit, regardless of arrival order."""
    return latest_per_key(edits_to_versions(edits, content_cols), "link", EDIT_ORDER)


def effective_category() -> Column:
    """Return the category a version is counted under, or null if it has no valid date."""
    return F.when(parse_publish_date(F.col("date_text")).isNotNull(), F.col("category"))


def count_category_changes(initial_versions: DataFrame, edits: DataFrame) -> DataFrame:
    """Count the links that the edits ``added`` to and ``removed`` from each category."""
    before = initial_versions.select("link", effective_category().alias("before"))
    after = get_latest_edits(edits, ("category", "date_text")).select(
        "link", effective_category().alias("after")
    )
    return (
        after.join(before, "link", "left")
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .unpivot([], ["before", "after"], "side", "category")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count_if(F.col("side") == "after").alias("added"),
            F.count_if(F.col("side") == "before").alias("removed"),
        )
    )


def build_version_history(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each link, with version numbers and validity intervals.

    No-op edits do not create a version. ``valid_from`` is null for the delivered version, and
    ``valid_to`` is null for the current version.
    """
    edit_versions = edits_to_versions(edits)
    skewed_links = (
        edit_versions.groupBy("link").count().where(F.col("count") > MAX_EDITS_PER_TASK)
    )
    has_skew = not skewed_links.isEmpty()
    # The delivered version has a null timestamp, so it sorts first.
    versions = (
        get_initial_versions(records)
        .withColumn("withdrawn", F.lit(False))
        .unionByName(edit_versions.distinct(), allowMissingColumns=True)
    )
    state = F.struct(*CONTENT_COLUMNS, "withdrawn")
    changes = (
        with_lag_lead(versions, "link", EDIT_ORDER, state, has_skew)
        .where(~state.eqNullSafe(F.col("previous")))
        .select(versions.columns)
    )
    return with_lag_lead(
        changes, "link", EDIT_ORDER, F.struct("edited_at"), has_skew
    ).select(
        "link",
        F.col("number").cast("int").alias("version"),
        *CONTENT_COLUMNS,
        "withdrawn",
        F.col("edited_at").alias("valid_from"),
        F.col("next.edited_at").alias("valid_to"),
    )
