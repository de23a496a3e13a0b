"""Data quality gate between the raw view log and downstream consumers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from viewloom.columns import ITEM, PUBLISHER, USER
from viewloom.concurrency import run_concurrently
from viewloom.errors import CheckError, ParameterError
from viewloom.functions.calendar import day_number
from viewloom.functions.engagement import is_engaged
from viewloom.functions.numeric import total
from viewloom.operators.distributed.joins import among, lookup
from viewloom.operators.preparing.views import with_watch_pct
from viewloom.sources.guards import RowConstraint, write_validated
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize

REASON = "reason"

# Reasons for rejecting a view, in the order they are checked.
REJECTION_REASONS = ("unknown_user", "unknown_item", "bad_seconds", "before_release")

# The release is partitioned by this copy of ``publisher_id``, so the data files retain all columns.
PUBLISHER_FOLDER = "publisher"


def validate_views(
    views: DataFrame, catalogue: DataFrame, users: DataFrame
) -> DataFrame:
    """Deduplicate views and add ``is_engaged`` and the first rejection ``reason`` (null if valid)."""
    items = catalogue.withColumns(
        {"is_catalogued": lit(True), "release_day": day_number()}
    )
    with_user_flag = lookup(
        views.distinct(), users.select(USER, lit(True).alias("is_known")), USER
    )
    rejection_conditions = [
        col("is_known").isNull(),
        col("is_catalogued").isNull(),
        col("seconds_viewed").isNull() | (col("seconds_viewed") < 0),
        day_number() < col("release_day"),
    ]
    reason = coalesce(*map(when, rejection_conditions, REJECTION_REASONS)).alias(REASON)
    enriched = with_watch_pct(with_user_flag, items, "is_catalogued", "release_day")
    return enriched.select(*views.columns, is_engaged().alias("is_engaged"), reason)


def evaluate_publishers(validated: DataFrame, max_rejected_share: float) -> DataFrame:
    """Compute view, rejection and engagement counts per publisher.

    ``is_published`` requires a valid engaged view and a rejection rate of at most ``max_rejected_share``.
    """
    if not 0 <= max_rejected_share <= 1:
        raise ParameterError("max_rejected_share must lie between 0 and 1")
    n_engaged = count_if(col(REASON).isNull() & col("is_engaged"))
    # Use a decimal to avoid floating-point error: a share of 0.29 allows exactly 29 of 100.
    is_within_threshold = F.count(REASON) <= F.count("*") * lit(
        Decimal(str(max_rejected_share))
    )
    return validated.groupBy(PUBLISHER).agg(
        F.count("*").alias("n_views"),
        *(count.alias(name) for name, count in _rejection_counts().items()),
        n_engaged.alias("n_engaged"),
        ((n_engaged > 0) & is_within_threshold).alias("is_published"),
    )


def write_release(
    validated: DataFrame, output: JobOutput, max_rejected_share: float, strict: bool
) -> DataFrame:
    """Write the ``views`` of the publishers that pass, the ``quarantine`` and the ``verdicts``.

    Returns the verdicts, with ``n_published`` as read back. Raises :class:`CheckError` if what was
    written disagrees with them, if a released view has no id, or if ``strict`` and any publisher fails.
    """
    validated = materialize(validated)
    verdicts = materialize(evaluate_publishers(validated, max_rejected_share))
    views = validated.drop("is_engaged")
    if strict:
        # Check before the large writes to fail fast.
        all_pass = RowConstraint(
            "only publishers that pass", col("is_published"), verdicts.columns
        )
        write_validated(output, "verdicts", verdicts, [all_pass])

    accepted = (
        views.filter(col(REASON).isNull())
        .drop(REASON)
        .withColumn(PUBLISHER_FOLDER, col(PUBLISHER))
    )
    accepted = among(accepted, verdicts.filter("is_published"), PUBLISHER)
    id_not_null = RowConstraint(
        "an id for every view", col("view_id").isNotNull(), [USER, ITEM, PUBLISHER]
    )
    released, quarantined = run_concurrently(
        validated.sparkSession,
        lambda: write_validated(
            output, "views", accepted, [id_not_null], partition_by=[PUBLISHER_FOLDER]
        ),
        lambda: write_validated(
            output,
            "quarantine",
            views.dropna(subset=REASON),
            figures=_rejection_counts(),
        ),
    )

    published_counts = released.rows.groupBy(PUBLISHER).agg(
        F.count("*").alias("n_published")
    )
    verdicts = verdicts.join(published_counts, PUBLISHER, "left").fillna(
        {"n_published": 0}
    )
    n_expected = when(
        col("is_published"), col("n_views") - sum(map(col, _rejection_counts()))
    ).otherwise(0)
    complete = RowConstraint(
        "all of a publisher's views or none",
        col("n_published") == n_expected,
        verdicts.columns,
    )
    actual_counts = {name: quarantined.figures[name] for name in _rejection_counts()}
    actual_counts["n_published"] = released.figures["n_rows"]
    reported = write_validated(
        output,
        "verdicts",
        verdicts,
        [complete],
        {name: total(name) for name in actual_counts},
    )
    if not actual_counts.items() <= reported.figures.items():
        raise CheckError(
            f"the verdicts state {reported.figures}, but the rows written were {actual_counts}"
        )
    return reported.rows


def _rejection_counts() -> dict[str, Column]:
    return {
        f"n_{reason}": F.count(when(col(REASON) == reason, 1))
        for reason in REJECTION_REASONS
    }
