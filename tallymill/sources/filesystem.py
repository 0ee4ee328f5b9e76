"""Basic file operations on any Hadoop-compatible filesystem."""

from pyspark.sql import SparkSession


class Location:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder."""
        return self._system.isDirectory(self._path)

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def address(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        if not entries:
            return []
        # Fetch all paths as one string; a JVM call per path would slow down long-running streams.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        serialized_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            f",{serialized_paths[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
        )

    def create_empty(self) -> None:
        """Create an empty file; fail if it already exists."""
        self._system.create(self._path, False).close()

    def create_folder(self) -> None:
        """Create a folder; fail if the path already exists."""
        if self.exists():
            raise FileExistsError(self.absolute())
        self._system.mkdirs(self._path)

    def rename(self, target: "Location") -> None:
        """Rename this path to ``target``; fail if the target already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.absolute()} to {target.absolute()}")


class TemporaryFolder(Location):
    """A folder created on initialization and deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.path = path
        self.create_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents recursively."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
