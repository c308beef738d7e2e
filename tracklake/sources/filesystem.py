"""Directory listing and small text file I/O on any file system accessible to the Spark session."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on a Hadoop-compatible file system."""

    filesystem: JavaObject
    hadoop_path: JavaObject

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Location":
        """Resolve a path with the session's Hadoop configuration and credentials."""
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        filesystem = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        return cls(filesystem, filesystem.makeQualified(hadoop_path))

    def __str__(self) -> str:
        return self.hadoop_path.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI, including the scheme."""
        return self.hadoop_path.toUri().toASCIIString()

    def child(self, name: str) -> "Location":
        return self.sibling(f"/{name}")

    def sibling(self, suffix: str) -> "Location":
        """Return the location formed by appending ``suffix`` to this path."""
        return Location(self.filesystem, self.hadoop_path.suffix(suffix))

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self.filesystem.getContentSummary(self.hadoop_path).getLength()

    def make_folder(self) -> None:
        self.filesystem.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.filesystem.listStatus(self.hadoop_path)
        ]

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self.filesystem.getFileStatus(self.hadoop_path).getModificationTime()

    def version(self) -> str:
        """Return a fingerprint that changes if the folder is replaced or files are added or removed."""
        summary = self.filesystem.getContentSummary(self.hadoop_path)
        return f"{self.modified()}-{summary.getFileCount()}-{summary.getLength()}"

    def create_if_absent(self) -> bool:
        """Atomically create an empty file. Only one of several concurrent callers succeeds."""
        self.filesystem.mkdirs(self.hadoop_path.getParent())
        # Hadoop's local file system uses a non-atomic check-then-create.
        if self.uri.startswith("file:"):
            return self.filesystem.pathToFile(self.hadoop_path).createNewFile()
        try:
            self.filesystem.create(self.hadoop_path, False).close()
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def move_visible_into(self, target: "Location") -> None:
        """Move non-hidden entries into ``target``. New subfolders are moved in a single rename."""
        for name in self.names():
            source = self.child(name)
            destination = target.child(name)
            if name.startswith(("_", ".")):
                continue
            if self.filesystem.isDirectory(destination.hadoop_path):
                source.move_visible_into(destination)
            elif not self.filesystem.rename(
                source.hadoop_path, destination.hadoop_path
            ):
                raise OSError(f"{source} could not be moved to {destination}")

    def read_text(self) -> str:
        stream = self.filesystem.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_lines(self) -> list[str]:
        """Return the lines of a text file, or an empty list if it does not exist."""
        return self.read_text().splitlines() if self.exists() else []

    def write_text(self, text: str) -> None:
        stream = self.filesystem.create(self.hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
