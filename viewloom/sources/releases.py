"""Versioned sets of tables that are published atomically."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from viewloom.errors import InputError
from viewloom.sources.filesystem import Location
from viewloom.sources.output import JobOutput

_PUBLISHED = "_PUBLISHED"


class ReleaseStore:
    """Versioned release directories. The latest with a ``_PUBLISHED`` marker is the current release.

    Creating the marker file is the only step visible to readers, and it is atomic on any file system.
    """

    def __init__(self, base_dir: Location):
        self._folder = base_dir

    @contextmanager
    def draft(self) -> Iterator[JobOutput]:
        """Stage a new release, publishing it if the block succeeds and deleting it otherwise."""
        version = (
            max((int(name.split("-")[0]) for name in self._published()), default=0) + 1
        )
        draft_dir = self._folder / f"{version:08d}-{uuid4().hex[:8]}"
        with draft_dir.created_unless_failing():
            yield JobOutput(draft_dir.spark, draft_dir.path)
        (draft_dir / _PUBLISHED).touch()

    def current(self) -> Location:
        if not (published := self._published()):
            raise InputError(f"nothing has been published at {self._folder.path}")
        return self._folder / published[-1]

    def superseded(self) -> list[str]:
        """Return the paths of older releases, which a retention policy can delete once they have no readers."""
        return [(self._folder / name).path for name in self._published()[:-1]]

    def _published(self) -> list[str]:
        return sorted(self._folder.folders_holding(_PUBLISHED))
