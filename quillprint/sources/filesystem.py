"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CAN_CONCATENATE = "fs.capability.paths.concat"


class FileSystem:
    """A wrapper around the file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self._gateway = context._gateway
        self._hadoop = context._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path
        self._files = self._path(path).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri_for_tasks(self, path: str) -> str:
        """Return ``path`` as a URI that Arrow's file systems can resolve."""
        uri = self._files.makeQualified(self._path(path)).toUri().toASCIIString()
        return uri.replace("s3a://", "s3://", 1)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._files.isFile(self._path(path))

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._files.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, path: str) -> int:
        """Return the total size of ``path`` in bytes."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, chunks: Iterable[str]) -> None:
        """Write a text file atomically, so readers never see partial content."""
        with self._draft_of(path) as temp_path, closing(
            self._plain_files().create(temp_path)
        ) as stream:
            for chunk in chunks:
                stream.write(chunk.encode())

    def concatenate(self, parts: Sequence[str], path: str) -> None:
        """Atomically concatenate non-empty files from the same folder into ``path``.

        File systems such as HDFS relink the existing blocks. Others fall back to a streaming copy.
        """
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        raw_fs = self._plain_files()
        with self._draft_of(path, beside=parts[0]) as temp_path:
            if raw_fs.hasPathCapability(temp_path, _CAN_CONCATENATE):
                raw_fs.create(temp_path).close()
                raw_fs.concat(temp_path, sources)
                return
            with closing(raw_fs.create(temp_path)) as output_stream:
                for source in sources:
                    with closing(raw_fs.open(source)) as input_stream:
                        input_stream.transferTo(output_stream)

    def make_folder(self, folder: str) -> None:
        """Create a folder and any missing parents, unless it already exists."""
        self._files.mkdirs(self._path(folder))

    def make_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. Fails if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not already exist."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}.")

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Callers must only pass folders they have just written."""
        self._files.delete(self._path(folder), True)

    def _plain_files(self) -> JavaObject:
        """Return the file system without local checksums, which break reads after manual edits."""
        is_local = self._files.getUri().getScheme() == "file"
        return self._files.getRawFileSystem() if is_local else self._files

    @contextmanager
    def _draft_of(self, path: str, beside: str | None = None) -> Iterator[JavaObject]:
        """Yield a temporary path that is renamed over ``path`` if the block succeeds."""
        target, sibling = (
            self._files.makeQualified(self._path(p)) for p in (path, beside or path)
        )
        temp_path = self._path(sibling.getParent(), f"_draft-{uuid.uuid4().hex}")
        yield temp_path
        rename_enum = getattr(self._hadoop, "Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            target.toUri(), self._settings
        )
        context.rename(temp_path, target, rename_options)
