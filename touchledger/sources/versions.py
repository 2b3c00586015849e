"""Atomic, versioned writes on plain file storage.

A writer writes a new data folder, then adds a numbered commit file that references it. Readers use the latest
commit, so a write that fails at any point leaves the previous version current. Committed data is never modified
or deleted; ``unused_folders`` lists the folders that a retention job may expire.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import SparkSession

from touchledger.filesystem import HadoopPath

_DATA_PREFIX = "data-"


@dataclass(frozen=True)
class Version:
    """Manifest of one committed version, listing its data folders from oldest to newest.

    ``removals`` maps a data folder to the folder of keys that it deletes from older folders. ``label``
    identifies the run or batch that wrote the version, so that a restart can skip completed work.
    ``row_count`` is known for a version that was written as a full snapshot.
    """

    folders: list[str] = field(default_factory=list)
    removals: dict[str, str] = field(default_factory=dict)
    label: str | None = None
    row_count: int | None = None


class VersionedFolder:
    """A directory updated through atomic commits, with optimistic concurrency control.

    An instance is pinned to the version it loaded when opened or last committed. If another writer has
    committed since then, the next commit fails instead of overwriting that writer's changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = HadoopPath(spark, f"{path}/_commits")
        latest = max(
            (name for name in self._commits.names() if name.endswith(".json")),
            default=None,
        )
        self._number = int(latest.removesuffix(".json")) if latest else 0
        self.version = (
            Version(**json.loads((self._commits / latest).read_text()))
            if latest
            else None
        )

    @staticmethod
    def new_folder() -> str:
        return f"{_DATA_PREFIX}{uuid4().hex}"

    def path_of(self, folder: str) -> str:
        """Resolve a folder's full path. Folder names are relative so that the directory can be relocated."""
        if folder.startswith("../"):
            return f"{self.path.rpartition('/')[0]}/{folder.removeprefix('../')}"
        return f"{self.path}/{folder}"

    def current(self) -> Version:
        if self.version is None:
            raise FileNotFoundError(f"there is no data at {self.path}")
        return self.version

    def current_path(self) -> str:
        """Return the data path of the current version, which must consist of a single folder."""
        [folder] = self.current().folders
        return self.path_of(folder)

    def commit(self, version: Version) -> None:
        (self._commits / f"{self._number + 1:012d}.json").create_text(
            json.dumps(asdict(version))
        )
        self._number += 1
        self.version = version

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield the output path for the next version, and commit it if the block exits without an error."""
        folder = self.new_folder()
        yield self.path_of(folder)
        self.commit(Version([folder]))

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded versions and uncommitted writes."""
        version = self.version or Version()
        in_use = {*version.folders, *version.removals.values()}
        names = HadoopPath(self.spark, self.path).names()
        return [
            self.path_of(name)
            for name in names
            if name.startswith(_DATA_PREFIX) and name not in in_use
        ]
