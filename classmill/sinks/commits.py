"""A commit log that makes numbered writes visible only once they are complete."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from classmill.storage import list_names, write_text

MARKERS_PER_PAGE = 1000


@dataclass(frozen=True)
class CommitLog:
    """Single-writer commit log for writes of one ``kind`` under ``path``.

    Each attempt writes to a unique folder and is then committed with an empty marker file. This requires no
    atomic rename or deletion, because uncommitted attempts are never read. Markers are
    paginated so that a commit never has to list the full history.
    """

    spark: SparkSession
    path: str
    kind: str

    def _page(self, page: int) -> dict[int, str]:
        markers = list_names(
            self.spark, f"{self.path}/_commits/{self.kind}/{page}", f"{self.kind}-*"
        )
        return {
            int(marker.split("-")[1]): f"{self.path}/{marker}" for marker in markers
        }

    def _pages(self) -> list[int]:
        return sorted(
            map(
                int,
                list_names(self.spark, f"{self.path}/_commits/{self.kind}", "[0-9]*"),
            )
        )

    def folders(self, start: int = 0) -> list[str]:
        """Return the folders of all commits numbered ``start`` or higher."""
        pages = (
            self._page(page)
            for page in self._pages()
            if page >= start // MARKERS_PER_PAGE
        )
        return [
            folder
            for page in pages
            for number, folder in page.items()
            if number >= start
        ]

    def next_number(self) -> int:
        return (
            max(next(filter(None, map(self._page, reversed(self._pages()))), [-1])) + 1
        )

    def commit(self, number: int, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a new folder and return the first folder committed for ``number``.

        A replayed number is still written, because a stream restores its state by recomputing the batch.
        """
        attempt_name = f"{self.kind}-{number:08d}-{uuid.uuid4().hex[:12]}"
        write_fn(f"{self.path}/{attempt_name}")
        page = number // MARKERS_PER_PAGE
        committed_folder = self._page(page).get(number)
        if committed_folder is None:
            write_text(
                self.spark,
                f"{self.path}/_commits/{self.kind}/{page}/{attempt_name}",
                "",
            )
        return committed_folder or f"{self.path}/{attempt_name}"

    def once(self, write_fn: Callable[[str], None]) -> str:
        """Return the committed folder, calling ``write_fn`` only if no run has committed one yet."""
        return next(iter(self.folders()), None) or self.commit(0, write_fn)
