"""Event-time progress of a streaming job, persisted across restarts."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from flowcast.functions import clock
from flowcast.sources import folders


@dataclass
class ProgressTracker:
    """Tracks event time across batches. Each advance is an empty marker directory named ``<batch>_<epoch second>``."""

    spark: SparkSession
    path: str
    _last: tuple[int, int] | None = None

    def before(self, batch_id: int) -> datetime | None:
        """Return the last event time recorded before this batch, so that a retried batch sees the same value."""
        if self._last is None or self._last[0] >= batch_id:
            markers = (
                tuple(map(int, name.split("_")))
                for name in folders.matching(self.spark, self.path, "*_*")
            )
            self._last = max(
                (marker for marker in markers if marker[0] < batch_id), default=None
            )
        return self._last and clock.EPOCH + timedelta(seconds=self._last[1])

    def record(self, batch_id: int, event_time: datetime) -> None:
        """Record the event time a batch has reached, truncated to the second."""
        self._last = batch_id, (event_time - clock.EPOCH) // timedelta(seconds=1)
        marker_path = f"{self.path}/{batch_id}_{self._last[1]}"
        if not folders.exists(self.spark, marker_path):
            folders.create_dir(self.spark, marker_path)
