"""Hadoop file system operations that Spark's readers and writers don't provide."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._tools = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI. Other libraries treat a path without a scheme as local."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """List the names of a directory's direct children, or return an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        paths = self._tools.stat2Paths(statuses)
        if not len(paths):
            return []
        # Fetch all paths from the JVM as one string, "{dir/a,dir/b}". Thousands of Py4J calls would take seconds.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        parent = paths[0].toString().rpartition("/")[0]
        return sorted(f",{listing}".split(f",{parent}/")[1:])

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def version(self, path: str) -> str:
        """Return a fingerprint of total size and modification time, which changes when the path is rewritten."""
        return f"{self.size(path)}@{self._system.getFileStatus(self._path(path)).getModificationTime()}"

    def tail(self, path: str, length: int) -> bytes | None:
        """Return the last ``length`` bytes of a file, or None for a directory."""
        status = self._system.getFileStatus(self._path(path))
        if status.isDirectory():
            return None
        with closing(self._system.open(self._path(path))) as stream:
            stream.seek(max(status.getLen() - length, 0))
            return bytes(stream.readAllBytes())

    def head(self, path: str, length: int) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(length))

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, path: str, content: str | bytes) -> None:
        """Create a small file atomically."""
        temp_path = f"{path}.draft"
        with closing(self._system.create(self._path(temp_path))) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file atomically, unless ``target`` already exists."""
        if not self.exists(target):
            directory, _, name = target.rpartition("/")
            fs = self._system
            temp_path = f"{directory}/.{name}.draft"
            self._tools.copy(
                fs, self._path(source), fs, self._path(temp_path), False, fs.getConf()
            )
            self.rename(temp_path, target)

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths that the caller has just created."""
        self._system.delete(self._path(path), True)
