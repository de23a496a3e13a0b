"""Replay a stored log as a stream in position order, regardless of its file order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewloom.errors import ParameterError
from viewloom.sources.filesystem import Location

_BEGUN, _DELIVERED = "_BEGUN", "_DELIVERED"


class LandingZone:
    """A directory of deliveries, each covering a range of log positions and named after its end position."""

    def __init__(self, folder: Location, log_df: DataFrame, position: str):
        self._folder = folder
        self._log = log_df
        self._position = col(position)

    def stream(self) -> DataFrame:
        """Return the deliveries as a stream. Run it only between deliveries to avoid partial reads."""
        reader = self._log.sparkSession.readStream.schema(self._log.schema)
        return reader.parquet(f"{self._folder.pattern}/*")

    def deliver(self, n_deliveries: int) -> Iterator[int | None]:
        """Copy rows past the previous run's high-water mark, yielding the new mark after each delivery.

        Always yields at least once, so a stream can process any backlog from an interrupted run.
        An incomplete delivery is retried in full in the first new delivery, so its rows may be duplicated.
        """
        if n_deliveries < 1:
            raise ParameterError("needs at least one delivery")
        high_water_mark = self._last(_DELIVERED)
        last_started = self._last(_BEGUN)
        min_pos, max_pos = (
            self._after(high_water_mark)
            .agg(F.min(self._position), F.max(self._position))
            .first()
        )
        if min_pos is None:
            yield high_water_mark
            return
        upper_bounds = (
            min_pos + (max_pos - min_pos) * i // n_deliveries
            for i in range(1, n_deliveries + 1)
        )
        for end_pos in sorted(
            {
                pos if last_started is None else max(pos, last_started)
                for pos in upper_bounds
            }
        ):
            delivery = self._folder / f"through_{end_pos}"
            (delivery / _BEGUN).touch()
            self._after(high_water_mark).filter(self._position <= end_pos).write.mode(
                "append"
            ).parquet(delivery.path)
            (delivery / _DELIVERED).touch()
            yield (high_water_mark := end_pos)

    def _after(self, position: int | None) -> DataFrame:
        return (
            self._log
            if position is None
            else self._log.filter(self._position > position)
        )

    def _last(self, marker: str) -> int | None:
        return max(
            (int(name.split("_")[1]) for name in self._folder.folders_holding(marker)),
            default=None,
        )
