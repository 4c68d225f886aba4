"""Minimal file utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> StorageDirectory:
        return StorageDirectory(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _locate(self):
        sc = self.spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toString().rstrip("/")

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden ones that start with _ or a dot."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        # Join the paths in the JVM: one Py4J call per entry is slow for thousands of entries.
        jvm = self.spark.sparkContext._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def read_note(self, name: str) -> str:
        """Return the contents of a small text file in this directory."""
        fs, hadoop_path = (self / name)._locate()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_note(self, name: str, text: str = "") -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_file = self / f"_{name}.draft"
        fs, hadoop_path = temp_file._locate()
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: StorageDirectory) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, source_path = self._locate()
        _, target_path = target._locate()
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
