"""Access to files on shared storage from the driver and executors."""

from __future__ import annotations

from urllib.parse import quote, urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        # Concatenate in the JVM: one Py4J call per entry would take minutes for the folders of a long-running stream.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rsplit("/", 1)[1] for path in joined_paths.split("\0") if path
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._new_path(self._path, name), False).close()

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry; both names are relative to this folder."""
        if not self._files.rename(
            self._new_path(self._path, name), self._new_path(self._path, new_name)
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri}")


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a :attr:`Folder.uri` or local path to an Arrow file system and path, for file I/O in Python tasks."""
    if not urlsplit(uri).scheme:
        return arrow_fs.LocalFileSystem(), uri
    scheme, rest = uri.split(":", 1)
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def read_first_existing(folder: str, *names: str) -> bytes:
    """Return the contents of the first file in ``names`` that exists in the folder."""
    fs, path = resolve_arrow_path(folder)
    for entry in fs.get_file_info([f"{path}/{name}" for name in names]):
        if entry.is_file:
            with fs.open_input_file(entry.path) as stream:
                return stream.read()
    raise FileNotFoundError(f"{folder} has no {' or '.join(names)}")
