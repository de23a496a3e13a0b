"""Feature drift detection between a model's training data and its current inputs.

A baseline stores a small histogram per feature. New rows are binned and counted during the scan,
so a comparison shuffles only counts and does not need the original baseline rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    ln,
    map_from_entries,
    nanvl,
    posexplode,
    struct,
    try_element_at,
    when,
)

from viewloom.errors import InputError, ParameterError
from viewloom.functions.numeric import compared, safe_divide, integer_divide
from viewloom.functions.reshaping import unpivot_columns
from viewloom.operators.distributed.ordering import add_global_row_numbers
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput
from viewloom.sources.scratch import materialize

FEATURE = "feature_name"

# Conventional population stability index (PSI) thresholds for moderate and major drift.
MODERATE_PSI, MAJOR_PSI = 0.1, 0.25

_MAX_BINS = 100
_HISTOGRAM_SCHEMA = f"{FEATURE} string, edges array<double>, counts array<long>"

# Pseudocount for empty bins, which keeps the PSI finite.
_EMPTY_BIN_PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class Baseline:
    """Baseline histograms: ascending bin ``edges`` and row ``counts`` for each feature.

    Bin 0 holds nulls and NaNs. Bin 1 holds values up to and including the first edge. The last bin is unbounded.
    """

    edges: dict[str, list[float]]
    counts: dict[str, list[int]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], n_bins: int = 10
    ) -> "Baseline":
        """Bin each feature of a materialized table at its exact quantiles. Frequent values yield fewer bins."""
        if not 2 <= n_bins <= _MAX_BINS:
            raise ParameterError(f"n_bins must lie between 2 and {_MAX_BINS}")
        edges = _quantile_edges(df, features, n_bins)
        counts = {
            name: [0] * (len(feature_edges) + 2)
            for name, feature_edges in edges.items()
        }
        for name, bin_no, n_rows in _count_by_bin(df, [], edges).collect():
            counts[name][bin_no] = n_rows
        return cls(edges, counts)

    def save(self, output: JobOutput, name: str) -> Location:
        """Write the baseline as Parquet under ``name`` and return its folder."""
        output.parquet(name, self._table(output.folder.spark).coalesce(1))
        return output.folder / name

    @classmethod
    def load(cls, folder: Location, features: Sequence[str]) -> "Baseline":
        """Load a baseline, raising :class:`InputError` unless the folder holds one for exactly these features."""
        reader = folder.spark.read.schema(_HISTOGRAM_SCHEMA)
        rows = (
            reader.parquet(folder.pattern).take(len(features) + 1)
            if folder.holds_data()
            else []
        )
        if sorted(row[FEATURE] if row.counts else "" for row in rows) != sorted(
            features
        ):
            raise InputError(
                f"no baseline of the features {list(features)} at {folder.path}"
            )
        return cls(
            *(
                {row[FEATURE]: row[field] for row in rows}
                for field in ("edges", "counts")
            )
        )

    def histograms(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return ``n_rows`` and ``share`` per group, feature and bin, alongside the baseline values.

        Bins that are empty in both datasets are omitted.
        """
        count_map = map_from_entries(collect_list(struct("bin_no", "count"))).alias(
            "tally"
        )
        current_counts = (
            _count_by_bin(df, group_cols, self.edges)
            .groupBy(*group_cols, FEATURE)
            .agg(count_map)
        )
        bins = current_counts.join(broadcast(self._table(df.sparkSession)), FEATURE)
        bins = bins.select("*", posexplode("counts").alias("bin_no", "n_baseline"))
        bins = bins.withColumn(
            "n_rows", coalesce(try_element_at("tally", "bin_no"), lit(0))
        )
        feature_window = Window.partitionBy(*group_cols, FEATURE)
        return bins.filter("n_rows + n_baseline > 0").select(
            *group_cols,
            FEATURE,
            "bin_no",
            get("edges", col("bin_no") - 1).alias("upper_edge"),
            "n_rows",
            "n_baseline",
            safe_divide("n_rows", F.sum("n_rows").over(feature_window)).alias("share"),
            safe_divide("n_baseline", F.sum("n_baseline").over(feature_window)).alias(
                "baseline_share"
            ),
        )

    def _table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, edges, self.counts[name]) for name, edges in self.edges.items()]
        return create_small_df(spark, rows, _HISTOGRAM_SCHEMA)


def compute_psi(histograms: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the population stability index ``psi`` and its ``drift`` severity per group and feature.

    ``moved_share`` is the total variation distance: the minimum fraction of rows that would have to change
    bins to match the baseline. All three are null if the baseline is empty.
    """
    feature_window = Window.partitionBy(*group_cols, FEATURE)
    actual, expected = (
        safe_divide(
            greatest(count_col, lit(_EMPTY_BIN_PSEUDOCOUNT)),
            F.sum(count_col).over(feature_window),
        )
        for count_col in ("n_rows", "n_baseline")
    )
    terms = histograms.withColumn("term", (actual - expected) * ln(actual / expected))
    metrics = terms.groupBy(*group_cols, FEATURE).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_baseline").alias("n_baseline"),
        (F.sum(F.abs(col("share") - col("baseline_share"))) / 2).alias("moved_share"),
        F.sum("term").alias("psi"),
    )
    psi = compared("psi")
    drift = when(psi >= MAJOR_PSI, "major").when(psi >= MODERATE_PSI, "moderate")
    return metrics.withColumn("drift", drift.when(psi.isNotNull(), "stable"))


def _quantile_edges(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute the edges of ``n_bins`` equal-frequency bins per feature. Only distinct values are sorted."""
    values = df.select(
        unpivot_columns(
            {name: _to_double_or_null(name) for name in features}, FEATURE, "value"
        )
    ).dropna()
    counts = materialize(values.groupBy(FEATURE, "value").count())
    ordered = add_global_row_numbers(
        counts, [FEATURE, "value"], "place", {"through": "count"}
    ).rows
    start = col("through") - col("count")
    offsets = ordered.groupBy(FEATURE).agg(
        F.min(start).alias("before"), F.sum("count").alias("size")
    )

    def quantile_index(position: Column) -> Column:
        return least(
            integer_divide((position - col("before")) * n_bins, col("size")),
            lit(n_bins - 1),
        )

    edges = ordered.join(broadcast(offsets), FEATURE).filter(
        quantile_index(col("through")) > quantile_index(start)
    )
    edge_rows = sorted(edges.select(FEATURE, "value").collect())
    return {
        name: [value for feature, value in edge_rows if feature == name]
        for name in features
    }


def _count_by_bin(
    df: DataFrame, group_cols: Sequence[str], edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    def assign_bin(name: str) -> Column:
        bin_no = sum(
            ((_to_double_or_null(name) > edge).cast("int") for edge in edges[name]),
            lit(1),
        )
        return when(_to_double_or_null(name).isNull(), 0).otherwise(bin_no)

    binned = df.select(
        *group_cols,
        unpivot_columns({name: assign_bin(name) for name in edges}, FEATURE, "bin_no"),
    )
    return binned.groupBy(*binned.columns).count()


def _to_double_or_null(name: str) -> Column:
    return nanvl(col(name).cast("double"), lit(None).cast("double"))
