"""Utilities for listing files, assigning row positions and managing metadata files."""

import hashlib
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from rodante.operators.lookup import lookup
from rodante.operators.sizing import Measured, create_local_dataframe

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
# A task reads about one split's worth of bytes, so its row count stays well below the gap between split positions.
_POSITIONS_PER_BYTE = 1 << 10
# Below this size, the shuffle overhead outweighs the gain in parallelism.
_MIN_REPARTITION_BYTES = 4 * 1024 * 1024


class ListedFile(NamedTuple):
    uri: str
    size: int
    modified_at: int


def list_files(spark: SparkSession, path: str) -> list[ListedFile]:
    """List the non-empty files that a scan of `path` reads, sorted by URI.

    Collecting is safe because Spark holds the same list on the driver to plan the scan.
    """
    files_df = spark.read.format("binaryFile").load(path)
    rows = files_df.selectExpr(
        "_metadata.file_path", "length", "unix_millis(modificationTime)"
    ).collect()
    return sorted(ListedFile(*row) for row in rows)


def digest(*values: object) -> str:
    """Return a SHA-256 fingerprint of file listings and options for change detection."""
    return hashlib.sha256(repr(values).encode()).hexdigest()


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits by planning once. Otherwise each job re-splits the files for the available cores."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def position_in_file(split_start: Column) -> Column:
    """Return a row position that increases within each file, given the byte offset of the row's split."""
    return split_start * _POSITIONS_PER_BYTE + monotonically_increasing_id().bitwiseAND(
        _ROWS_PER_TASK - 1
    )


def with_file_position(
    df: DataFrame, files: Sequence[ListedFile], position_col: str
) -> DataFrame:
    """Add a unique `position_col` to a scan of `files` that increases across files and within each file.

    Tasks process files and splits in arbitrary order, so a plain row counter would not preserve source order.
    """
    uris = [file.uri for file in files]
    offsets = accumulate(
        (file.size * _POSITIONS_PER_BYTE + _ROWS_PER_TASK for file in files), initial=0
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, list(zip(uris, offsets)), "_uri string, _offset long"
    )
    indexed_df = df.withColumns(
        {
            "_uri": col("_metadata.file_path"),
            position_col: position_in_file(col("_metadata.file_block_start")),
        }
    )
    indexed_df = lookup(
        indexed_df,
        Measured(offsets_df, len(uris), {"_uri": sum(map(len, uris))}),
        ["_uri"],
        "inner",
    )
    return indexed_df.withColumn(position_col, col("_offset") + col(position_col)).drop(
        "_uri", "_offset"
    )


class Location:
    """A file or directory on a Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves the same way on every machine."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def size(self) -> int:
        return self._files.getFileStatus(self._hadoop_path).getLen()

    def children(self) -> dict[str, float]:
        """Map each name in this directory to its modification time in seconds, by the file system's clock."""
        statuses = self._files.listStatus(self._hadoop_path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def require_replaceable(self) -> None:
        """Raise FileExistsError unless the path is missing, empty or Spark output, to prevent accidental data loss."""
        if self.exists() and not (self / "_SUCCESS").exists():
            if not all(
                name.startswith(("part-", "_", ".")) or "=" in name
                for name in self.children()
            ):
                raise FileExistsError(
                    f"{self.path} holds files that are no table of Spark's; not replacing it"
                )

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_start(self, max_bytes: int) -> bytes:
        """Read up to `max_bytes` from the start of the file, decompressing it if its extension matches a codec."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._files.getConf()).getCodec(self._hadoop_path)
        stream = self._files.open(self._hadoop_path)
        try:
            stream = stream if codec is None else codec.createInputStream(stream)
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def rename_to(self, destination: "Location") -> None:
        """Rename this file, raising FileExistsError if `destination` exists or the rename fails."""
        if destination.exists() or not self._files.rename(
            self._hadoop_path, destination._hadoop_path
        ):
            raise FileExistsError(destination.path)

    def remove_file(self) -> None:
        """Delete a single file. Only use this on a file written in the same run."""
        self._files.delete(self._hadoop_path, False)


def repartition_if_needed(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition by the unique `key_col` if the scan would leave most cores idle, as with a single input file.

    Small inputs and scans that already have enough splits, including all large scans, are returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    cumulative_sizes = accumulate(
        Location(spark, unquote(file)).size() for file in files
    )
    if 2 * len(files) >= parallelism or all(
        size < _MIN_REPARTITION_BYTES for size in cumulative_sizes
    ):
        return df
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key_col)
    )
