"""Utilities for small files on any file system accessible to the Spark session."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, replace, substr, url_decode


def compute_folder_fingerprint(spark: SparkSession, folder: str) -> int:
    """Return a hash that changes whenever a file under the folder is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return (
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
        or 0
    )


def decode_path(uri_col: str) -> Column:
    """Decode a column of file URIs that Spark has percent-encoded."""
    return url_decode(replace(uri_col, lit("+"), lit("%2B")))


def list_files(
    spark: SparkSession, path: str, subfolders: Sequence[str] = ()
) -> DataFrame:
    """Return ``file, name, size, modified`` for a file, or for all files under a folder or its given ``subfolders``.

    ``file`` is the full URI, ``name`` is relative to ``path``, and ``modified`` is in epoch milliseconds.
    """
    paths = [f"{path}/{subfolder}" for subfolder in subfolders] or [path]
    relative_path = substr(
        decode_path("_metadata.file_path"),
        lit(len(Folder(spark, path).uri().rstrip("/")) + 2),
    )
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
        expr("_metadata.file_path AS file"),
        relative_path.alias("name"),
        expr("_metadata.file_size AS size"),
        expr("unix_millis(_metadata.file_modification_time) AS modified"),
    )


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._to_path = self._hadoop.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file in the folder."""
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"draft-{uuid4().hex}"
        target = self._to_path(self._path, name)
        self.write_text(temp_name, text)
        if self._fs.exists(target) or not self._fs.rename(
            self._to_path(self._path, temp_name), target
        ):
            raise FileExistsError(target.toString())

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, overwriting any existing contents."""
        stream = self._fs.create(self._to_path(self._path, name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Move a file under this folder to ``new_name``, overwriting any existing file."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        target = self._to_path(self.uri(), new_name)
        self._fs.mkdirs(target.getParent())
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._to_path(self.uri(), name), target, options)

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)

    def _new_child(self, prefix: str):
        child = self._to_path(self._path, f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(child)
        return child
