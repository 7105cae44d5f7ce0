"""File operations on any storage that Spark can access: local disk, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20
IN_PROGRESS_SUFFIX = ".unfinished"


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def parent_folder(path: str) -> str:
    """Return the parent folder of a path."""
    return path.rstrip("/").rpartition("/")[0] or "."


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _in_progress_marker_path(path: str) -> str:
    return f"{parent_folder(path)}/.{base_name(path)}{IN_PROGRESS_SUFFIX}"


class Storage:
    """Wrapper around a session's Hadoop file systems. Handles paths and bytes only; rows go through Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _remove(self, managed_path: str) -> None:
        fs, hadoop_path = self._open(managed_path)
        fs.delete(hadoop_path, True)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def find(self, folder: str, pattern: str) -> list[str]:
        """List the entries under a folder that match a glob pattern, as sorted relative paths."""
        fs, hadoop_path = self._open(f"{escape_glob(folder)}/{pattern}")
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(hadoop_path)
        )
        if not paths:
            return []
        # Fetching one joined string from the JVM is much faster than a Py4J call per entry.
        entries = self._gateway.new_array(self._jvm.java.lang.Object, len(paths))
        self._jvm.java.lang.System.arraycopy(paths, 0, entries, 0, len(paths))
        matches = (
            getattr(self._jvm, "org.apache.commons.lang3.StringUtils")
            .joinWith("\0", entries)
            .split("\0")
        )
        return sorted(
            "/".join(match.split("/")[-pattern.count("/") - 1 :]) for match in matches
        )

    @contextmanager
    def writing(self, path: str) -> Iterator[None]:
        """Create an in-progress marker for a path and remove it only if the block succeeds.

        Folder writes and renames aren't atomic on object stores, so an existing folder may be incomplete.
        Using an in-progress marker rather than a success marker also supports folders written by other tools.
        """
        self.write_text(_in_progress_marker_path(path))
        yield
        self._remove(_in_progress_marker_path(path))

    def is_unfinished(self, path: str) -> bool:
        """Return whether the path has an in-progress marker from ``writing``."""
        return self.exists(_in_progress_marker_path(path))

    def is_complete(self, path: str) -> bool:
        """Return whether the path exists and has no in-progress marker."""
        return self.exists(path) and not self.is_unfinished(path)

    def find_complete(self, folder: str, pattern: str) -> list[str]:
        """List the entries in a folder that match a glob pattern and have no in-progress marker."""
        entries = self.find(folder, pattern)
        in_progress = {
            marker[1:].removesuffix(IN_PROGRESS_SUFFIX)
            for marker in self.find(folder, f".{pattern}{IN_PROGRESS_SUFFIX}")
        }
        return [entry for entry in entries if entry not in in_progress]

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they don't exist."""
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        fs, target_path = self._open(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def write_text(self, path: str, text: str = "") -> None:
        """Create or overwrite a small text file."""
        fs, hadoop_path = self._open(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        fs, hadoop_path = self._open(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self, path: str) -> str | None:
        """Return the first line of a text file without its line terminator, or None if the file is empty."""
        fs, hadoop_path = self._open(path)
        java_io = self._jvm.java.io
        with closing(fs.open(hadoop_path)) as stream:
            return java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()

    def concatenate(self, parts: Iterable[tuple[str, int]], target: str) -> None:
        """Create or overwrite a file by concatenating (path, bytes to skip) parts through a fixed-size buffer.

        The output is staged next to the target and then renamed, so an interruption leaves the existing file intact.
        """
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with self.staging_folder(parent_folder(target)) as staging:
            target_fs, temp_path = self._open(f"{staging}/draft")
            if target_fs.getUri().getScheme() == "file":
                # Use the raw file system so Hadoop doesn't leave a checksum file next to the output.
                target_fs = target_fs.getRawFileSystem()
            with closing(target_fs.create(temp_path, True)) as output_stream:
                for path, skip_bytes in parts:
                    fs, hadoop_path = self._open(path)
                    with closing(fs.open(hadoop_path)) as input_stream:
                        input_stream.skipNBytes(skip_bytes)
                        copy_bytes(input_stream, output_stream, COPY_BUFFER_BYTES)
            self.replace_file(f"{staging}/draft", target)

    def replace_file(self, source: str, target: str) -> None:
        """Rename a file, overwriting the target if it exists."""
        fs, target_path = self._open(target)
        rename_option = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), self._settings
        )
        context.rename(self._path(source), target_path, options)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging path that table readers ignore, and delete it recursively on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._remove(folder)

    def scratch_folder(self, parent: str) -> str:
        """Create an empty temporary folder that is deleted when the application exits."""
        folder = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._open(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder
