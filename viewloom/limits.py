"""Size thresholds at which operators switch execution strategy.

Limits never affect results: inputs that exceed one use a different, equally exact strategy.
Each limit can be overridden by setting its key in the Spark session configuration.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum rows per group that a single task may sort. Larger groups are range-partitioned.
MAX_GROUP_ROWS = Limit("spark.viewloom.maxGroupRows", 200_000)

# Target rows per task for sorts and aggregations whose partition count scales with table size.
MAX_TASK_ROWS = Limit("spark.viewloom.maxTaskRows", 500_000)

# Maximum items per user collected into one array. Longer histories are split into segments.
MAX_BASKET_ITEMS = Limit("spark.viewloom.maxBasketItems", 512)

# Maximum long-history users stored as vector components instead of being expanded into item pairs.
MAX_FACTORED_USERS = Limit("spark.viewloom.maxFactoredUsers", 64)

# Maximum items that one task scores against. Models within this limit are broadcast in full.
MAX_BLOCK_ITEMS = Limit("spark.viewloom.maxBlockItems", 1024)

# Maximum items per group for brute-force scoring against every user. Larger groups are sorted into blocks first.
MAX_UNSORTED_ITEMS = Limit("spark.viewloom.maxUnsortedItems", 4096)

# Maximum items broadcast when joining a stream of views. Above this, the views are salted and shuffled.
MAX_BROADCAST_ITEMS = Limit("spark.viewloom.maxBroadcastItems", 1_000_000)

# Maximum users that one task scores against a block of items.
MAX_BAND_ROWS = Limit("spark.viewloom.maxBandRows", 8192)

# Maximum user-item interactions that one task multiplies by a block of similarities.
MAX_BAND_CELLS = Limit("spark.viewloom.maxBandCells", 2**19)

# Maximum links per item for join-based scoring. Above this, scores are computed in tiles.
MAX_FOLLOWED_LINKS = Limit("spark.viewloom.maxFollowedLinks", 64)

# Maximum fixed-size partial results collected from the tasks of one pass.
MAX_FETCHED_PARTS = Limit("spark.viewloom.maxFetchedParts", 256)
