"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from copy import copy

from pyspark.sql import SparkSession


class HadoopPath:
    """A path or glob on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._glob_filter = getattr(sc._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._jvm = sc._jvm

    def exists(self) -> bool:
        return bool(self._files.globStatus(self._path))

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> Iterator[str]:
        """Yield directory entry names, skipping those that Spark treats as hidden."""
        for status in self._files.listStatus(self._path) if self.is_folder() else ():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def files(self) -> Iterator[HadoopPath]:
        """Yield non-hidden files at or under the path or glob, ordered by depth, then name."""
        pattern = self._path
        while matches := self._files.globStatus(pattern):
            for match in filter(lambda status: status.isFile(), matches):
                file = copy(self)
                file._path = match.getPath()
                yield file
            pattern = pattern.suffix("/[^_.]*")

    def head(self, size: int) -> bytes:
        """Read up to the first ``size`` bytes of the file, decompressing as Spark's readers do."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        stream = self._files.open(self._path)
        try:
            if codec := codec_factory(self._files.getConf()).getCodec(self._path):
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Replace the suffix of the part files in this directory."""
        for status in self._files.listStatus(
            self._path, self._glob_filter(f"part-*{old_suffix}")
        ):
            name = status.getPath().getName().removesuffix(old_suffix) + new_suffix
            if not self._files.rename(status.getPath(), self._path.suffix(f"/{name}")):
                raise OSError(f"Could not rename {status.getPath().toString()}")

    def count(self, pattern: str) -> int:
        """Count directory entries matching a glob, without fetching each one from the JVM."""
        return len(self._files.listStatus(self._path, self._glob_filter(pattern)))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file by renaming a temporary file, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another job")
