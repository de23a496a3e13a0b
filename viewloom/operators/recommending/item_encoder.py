"""Item feature encoder that can be fitted on one catalogue, saved, and applied to any other."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, struct

from viewloom.columns import ITEM
from viewloom.errors import InputError
from viewloom.operators.distributed.joins import lookup
from viewloom.operators.distributed.ordering import with_global_rank
from viewloom.operators.modelling.scaling import Standardizer
from viewloom.operators.recommending.item_features import ONE_HOT_PREFIXES
from viewloom.sources.filesystem import Location
from viewloom.sources.literals import create_small_df
from viewloom.sources.output import JobOutput
from viewloom.sources.tables import require_columns

# Vector index of the standardised duration. The one-hot features follow it.
DURATION_INDEX = 0

ENCODED_COLUMNS = tuple(ONE_HOT_PREFIXES)


@dataclass(frozen=True)
class ItemEncoder:
    """Standardises ``minutes`` and one-hot encodes the categorical columns.

    ``codes`` maps each ``column`` and ``code`` to a vector ``index``. It is a DataFrame rather than an
    in-memory list, so there is no limit on cardinality.
    """

    scaler: Standardizer
    codes: DataFrame

    @classmethod
    def fit(cls, items: DataFrame) -> "ItemEncoder":
        codes = (
            items.unpivot([], list(ENCODED_COLUMNS), "column", "code")
            .dropna()
            .distinct()
        )
        return cls(
            Standardizer.fit(items, ["minutes"]),
            with_global_rank(codes, ["column", "code"], "index"),
        )

    def save(self, output: JobOutput, name: str) -> Location:
        """Write ``codes`` and then ``scale`` as Parquet under ``name``, and return that folder."""
        scale = [(self.scaler.means["minutes"], self.scaler.deviations["minutes"])]
        scale = create_small_df(
            self.codes.sparkSession, scale, "mean double, deviation double"
        )
        output.parquet(f"{name}/codes", self.codes)
        output.parquet(f"{name}/scale", scale)
        return output.folder / name

    @classmethod
    def load(cls, folder: Location) -> "ItemEncoder":
        tables = folder / "codes", folder / "scale"
        if not all(table.holds_data() for table in tables):
            raise InputError(f"no finished item encoder at {folder.path}")
        codes, scale = (folder.spark.read.parquet(table.pattern) for table in tables)
        mean, stddev = scale.first()
        return cls(Standardizer({"minutes": mean}, {"minutes": stddev}), codes)

    def encode(self, items: DataFrame) -> DataFrame:
        """Encode each item as a sparse ``vector`` of ``index`` and ``value`` entries, ordered by index.

        The duration entry is always present, and is 0 if minutes are missing or had no variance when
        fitted. Codes that are null or were not seen during fitting are omitted.
        """
        duration = _sparse_entry(lit(DURATION_INDEX), coalesce("minutes", lit(0.0)))
        entries = array(
            duration,
            *(
                _sparse_entry(col(f"{name}_index"), lit(1.0))
                for name in ENCODED_COLUMNS
            ),
        )
        vector = F.filter(entries, lambda entry: entry["index"].isNotNull())
        return self.scaler.transform(self._with_indexes(items)).select(
            ITEM, vector.alias("vector")
        )

    def coverage(self, items: DataFrame) -> DataFrame:
        """Return one row with the item count and the number of null and unknown codes in each column."""
        counts = [count("*").alias("n_items")]
        for name in ENCODED_COLUMNS:
            counts.append((count("*") - count(name)).alias(f"n_null_{name}"))
            counts.append(
                (count(name) - count(f"{name}_index")).alias(f"n_unknown_{name}")
            )
        return self._with_indexes(items).agg(*counts)

    def _with_indexes(self, items: DataFrame) -> DataFrame:
        require_columns(items, [ITEM, "minutes", *ENCODED_COLUMNS], "of items")
        items = items.select(ITEM, "minutes", *ENCODED_COLUMNS)
        for name in ENCODED_COLUMNS:
            column_codes = self.codes.filter(col("column") == name).select(
                "code", "index"
            )
            items = lookup(items, column_codes.toDF(name, f"{name}_index"), name)
        return items


def _sparse_entry(index: Column, value: Column) -> Column:
    return struct(index.alias("index"), value.alias("value"))
