"""Directory listing and small text file I/O on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, even if the folder's path is relative."""
        return self._files.makeQualified(self._at(name)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of the entries directly inside the folder or a subfolder."""
        if not self.has(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subfolder))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder without overwriting an existing target."""
        target = self._at(new_name)
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise FileExistsError(
                f"Another writer created {self.path}/{new_name} first."
            )

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so that readers never see a partial write."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
