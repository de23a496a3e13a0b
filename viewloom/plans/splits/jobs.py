"""Train and test splits of views and ratings."""

from pyspark.sql import DataFrame, SparkSession

from viewloom.columns import ITEM, USER
from viewloom.functions.randomness import DEFAULT_SEED
from viewloom.operators.preparing import splits
from viewloom.operators.preparing.views import first_ratings
from viewloom.registry import job
from viewloom.sources.tables import Tables


@job
def split_global_temporal(
    spark: SparkSession, data_dir: str, *, train_pct: int = 60, validation_pct: int = 20
) -> DataFrame:
    """Number all distinct views chronologically and split them into train, validation and test sets."""
    views = Tables(spark, data_dir).views
    return splits.split_by_time(
        views, train_pct=train_pct, validation_pct=validation_pct
    )


@job
def split_per_user(
    spark: SparkSession, data_dir: str, *, train_pct: int = splits.TRAIN_PCT
) -> DataFrame:
    """Hold out each user's last views for testing, with one split ordered by time and another by item."""
    views = Tables(spark, data_dir).views
    split_columns = [splits.TIME_SIDE, splits.ITEM_SIDE]
    return splits.per_user(views, split_columns, train_pct=train_pct).select(
        "view_id", USER, *split_columns
    )


@job
def split_ratings_random(
    spark: SparkSession,
    data_dir: str,
    *,
    train_pct: int = splits.TRAIN_PCT,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the first rating per user and item to train or test using a reproducible random split."""
    return splits.split_randomly(
        first_ratings(Tables(spark, data_dir).views), [USER, ITEM], train_pct, seed
    )
