"""Loaders for job inputs that need more than a single table read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from viewloom.columns import USER
from viewloom.operators.distributed.joins import among
from viewloom.operators.preparing.subscriptions import build_subscription_events
from viewloom.sources.list_files import read_method_files, read_users
from viewloom.sources.scratch import materialize
from viewloom.sources.tables import Tables

# Wide-format recommendation CSV files, as ``{method: path}``.
ListFiles = Mapping[str, str] | None


def get_subscription_events(tables: Tables) -> DataFrame:
    """Combine subscriptions and cancellations into a single event log."""
    return build_subscription_events(tables.subscriptions, tables.cancellations)


def read_optional_users(spark: SparkSession, users_file: str) -> DataFrame | None:
    """Read distinct users from a CSV file, or return None (all users) if the path is empty."""
    return materialize(read_users(spark, users_file)) if users_file else None


def filter_to_listed_users(df: DataFrame, users_file: str) -> DataFrame:
    """Filter ``df`` to the users in a CSV file, or return it unchanged if the path is empty."""
    users = read_optional_users(df.sparkSession, users_file)
    return df if users is None else among(df, users, USER)


def load_evaluation_lists(
    tables: Tables, list_files: ListFiles, users_file: str
) -> DataFrame:
    """Load lists from ``list_files`` or else the rec_lists table, filtered by ``users_file`` if set."""
    lists = (
        read_method_files(tables.spark, list_files) if list_files else tables.rec_lists
    )
    return (
        materialize(filter_to_listed_users(lists, users_file))
        if list_files or users_file
        else lists
    )
