"""Lightweight state persisted between micro-batches, such as the weights of an online model.

The state is stored in the stream's checkpoint. A batch starts only from the previous batch's
state, so a retry starts from the same values.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillwatch.errors import MissingInputError
from tillwatch.sources import storage

# A retry needs only the previous batch's state. Older states are retained for debugging.
MAX_RETAINED_BATCH_STATES = 10


@dataclass(frozen=True)
class Handover:
    """Stores a small JSON state for each recent micro-batch in a rotating set of files."""

    spark: SparkSession
    checkpoint: str

    def receive(self, batch_id: int) -> Any:
        """Return the state saved by the previous batch, or None for the first batch."""
        state = self.already_left(batch_id - 1)
        if batch_id and state is None:
            raise MissingInputError(
                f"{self.checkpoint} lacks the state of batch {batch_id - 1}."
            )
        return state

    def leave(self, batch_id: int, state: Any) -> None:
        """Save this batch's state for the next batch."""
        storage.write_json(self.spark, self._path(batch_id), {str(batch_id): state})

    def already_left(self, batch_id: int) -> Any:
        """Return the state already saved for this batch, or None if there is none."""
        if not storage.exists(self.spark, self._path(batch_id)):
            return None
        return storage.read_json(self.spark, self._path(batch_id)).get(str(batch_id))

    def _path(self, batch_id: int) -> str:
        return f"{self.checkpoint}/handover/{batch_id % MAX_RETAINED_BATCH_STATES}.json"
