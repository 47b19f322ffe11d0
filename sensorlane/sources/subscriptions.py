"""Track a job's read position in a stream. Spark's checkpoint determines what is new; this limits what it scans."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame

from sensorlane.sources.filesystem import SharedPath
from sensorlane.sources.streams import BATCHES_PER_RANGE, Stream, StreamFolder

# Maximum stored bytes per micro-batch when processing a backlog. A larger source batch is processed on its own.
MAX_BATCH_BYTES_SETTING = "spark.sensorlane.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 4 << 30


def create_subscription(source: Stream, path: str) -> Subscription:
    """Create a subscription to ``source``. Folder subscriptions store their bookmark in the directory ``path``."""
    return (
        FolderSubscription(source, path)
        if isinstance(source, StreamFolder)
        else Subscription(source)
    )


class Subscription:
    """A subscription to a stream whose connector discovers new messages and limits the micro-batch size itself."""

    def __init__(self, source: Stream):
        self.source = source

    def may_have_news(self) -> bool:
        return True

    def backlog(self) -> Iterator[DataFrame]:
        """Yield the streaming DataFrames that precede ``rest``. Fully process each one before requesting the next."""
        return iter(())

    def rest(self) -> DataFrame:
        return self.source.subscribe()

    def note_live_batch(self) -> None:
        """Hook to call at the start of every micro-batch of a long-running query on ``rest``."""

    @contextmanager
    def catching_up(self) -> Iterator[None]:
        """Wrap a run that processes all available input."""
        yield


class FolderSubscription(Subscription):
    """Bookmarks a stream folder's read position. All earlier batches have been consumed and are not listed again."""

    def __init__(self, source: StreamFolder, path: str):
        super().__init__(source)
        self._folder = SharedPath(source.spark, path)
        self._seen_at_batch_starts: deque[int] = deque(maxlen=2)

    def may_have_news(self) -> bool:
        return self._bookmark() < self.source.next_batch_id()

    def backlog(self) -> Iterator[DataFrame]:
        max_bytes = int(
            self.source.spark.conf.get(
                MAX_BATCH_BYTES_SETTING, str(DEFAULT_MAX_BATCH_BYTES)
            )
        )
        start_id = self._bookmark()
        chunk = []
        chunk_bytes = 0
        for batch_id in sorted(
            takewhile(
                lambda candidate_id: candidate_id >= start_id,
                self.source.newest_first(),
            )
        ):
            batch_bytes = self.source.batch_path(batch_id).n_bytes()
            if chunk and (
                chunk_bytes + batch_bytes > max_bytes or len(chunk) == BATCHES_PER_RANGE
            ):
                yield self.source.subscribe_to(chunk)
                self._move_bookmark(batch_id)
                chunk, chunk_bytes = [], 0
            chunk.append(batch_id)
            chunk_bytes += batch_bytes

    def rest(self) -> DataFrame:
        self._seen_at_batch_starts.clear()
        return self.source.subscribe(self._bookmark())

    def note_live_batch(self) -> None:
        # Input available two micro-batches ago was consumed no later than the previous one, which has committed.
        if len(self._seen_at_batch_starts) == 2:
            self._move_bookmark(self._seen_at_batch_starts[0])
        self._seen_at_batch_starts.append(self.source.next_batch_id())

    @contextmanager
    def catching_up(self) -> Iterator[None]:
        end_id = self.source.next_batch_id()
        yield
        self._move_bookmark(end_id)

    def _bookmark(self) -> int:
        """Return the stored bookmark, initializing it from the stream's ``start`` for a new subscription."""
        if marker_name := next(self._folder.names("from-*"), None):
            return int(marker_name.removeprefix("from-"))
        start_id = self.source.next_batch_id() if self.source.start == "latest" else 0
        (self._folder / f"from-{start_id}").touch()
        return start_id

    def _move_bookmark(self, batch_id: int) -> None:
        if (current_id := self._bookmark()) < batch_id:
            (self._folder / f"from-{current_id}").rename(
                self._folder / f"from-{batch_id}"
            )
