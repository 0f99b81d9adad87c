"""File operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Each rename blocks on a round trip to the server, so large batches run concurrently.
_MAX_CONCURRENT_MOVES = 32


def is_hidden(name: str) -> bool:
    """Return whether Spark's file readers ignore a file or folder with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class FileSystem:
    """A wrapper around Hadoop's FileSystem API that accepts string paths.

    It never overwrites existing paths and deletes only folders created by the same instance.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._hadoop_settings = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._own_folders: set[str] = set()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._hadoop_settings), hadoop_path

    def _entries(self, folder: str) -> Sequence[JavaObject]:
        fs, hadoop_path = self._locate(folder)
        return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def is_local(self, path: str) -> bool:
        """Return whether the path is on a locally mounted file system."""
        fs, _ = self._locate(path)
        return fs.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of everything under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def modified(self, path: str) -> int:
        """Return the modification time of a file or folder in epoch milliseconds."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entry names, or an empty list if it is missing."""
        names = (status.getPath().getName() for status in self._entries(folder))
        return sorted(name for name in names if not is_hidden(name))

    def data_files(self, folder: str) -> dict[str, int]:
        """Return the size of every non-hidden file under a folder, keyed by relative path."""
        sizes: dict[str, int] = {}
        for status in self._entries(folder):
            name = status.getPath().getName()
            if is_hidden(name):
                continue
            if status.isDirectory():
                nested_sizes = self.data_files(f"{folder}/{name}")
                sizes.update(
                    {f"{name}/{path}": size for path, size in nested_sizes.items()}
                )
            else:
                sizes[name] = status.getLen()
        return dict(sorted(sizes.items()))

    def ensure_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {folder}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising if the target already exists."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        self.ensure_folder(target_path.getParent().toString() or ".")
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"could not move {source} to {target}")
        if source in self._own_folders:
            self._own_folders.remove(source)
            self._own_folders.add(target)

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Apply each ``(source, target)`` move, in no guaranteed order."""
        if len(moves) <= _MAX_CONCURRENT_MOVES:
            for source, target in moves:
                self.move(source, target)
            return
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, *zip(*moves, strict=True)))

    def move_content(self, source: str, target: str) -> list[str]:
        """Merge non-hidden entries into ``target`` with minimal renames; return the new paths."""
        moves = list(self._merging_moves(source, target))
        self.move_all(moves)
        return [target_path for _, target_path in moves]

    def _merging_moves(self, source: str, target: str) -> Iterator[tuple[str, str]]:
        for status in self._entries(source):
            name = status.getPath().getName()
            if is_hidden(name):
                continue
            if status.isDirectory() and self.exists(f"{target}/{name}"):
                yield from self._merging_moves(f"{source}/{name}", f"{target}/{name}")
            else:
                yield f"{source}/{name}", f"{target}/{name}"

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            output_stream.write(text.encode())
        self.move(temp_path, path)

    def remember(self, path: str, default_factory: Callable[[], str]) -> str:
        """Return the text at ``path``, creating the file from ``default_factory`` if missing."""
        if self.exists(path):
            return self.read_text(path)
        text = default_factory()
        self.write_text(path, text)
        return text

    def create_folder(self, folder: str) -> str:
        """Create an empty folder owned by this instance, raising if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.ensure_folder(folder)
        self._own_folders.add(folder)
        return folder

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create an empty folder with a unique name."""
        return self.create_folder(
            posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        )

    def owns(self, folder: str) -> bool:
        """Return whether this instance created the folder, possibly under another name."""
        return folder in self._own_folders

    def discard(self, folder: str) -> None:
        """Delete a folder created by this instance; raise ``PermissionError`` for other paths."""
        if not self.owns(folder):
            raise PermissionError(f"{folder} was not created by this run")
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)
        self._own_folders.remove(folder)

    def discard_all(self) -> None:
        """Delete every folder created by this instance."""
        for folder in list(self._own_folders):
            self.discard(folder)

    @contextmanager
    def scratch(self, parent: str, prefix: str = "_draft") -> Iterator[str]:
        """Yield a temporary folder and delete it on exit, unless it has been moved."""
        folder = self.new_folder(parent, prefix)
        try:
            yield folder
        finally:
            if self.owns(folder):
                self.discard(folder)
