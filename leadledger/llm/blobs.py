"""Binary files that Spark writes and Python workers map into memory."""

from __future__ import annotations

import glob
import os
import re
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.session import shuffles_freed


def write_blobs(table: DataFrame, path: str) -> None:
    """One file for each row (kind, bucket, payload), in folders kind=/bucket= under ``path``.

    The files go through Spark's own writer, so any file system that Spark
    reaches will do, and repeated tasks leave no second copy.  A file holds the
    payload and one more byte.  (kind, bucket) must be unique.
    """
    table.select("kind", "bucket", F.col("payload").cast("string")).write.partitionBy("kind", "bucket").text(path)


def read_blobs(spark: SparkSession, path: str, kind: int) -> DataFrame:
    """(path, payload) of all files of a kind, each payload with the one byte that follows it."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    if "kind" in files.columns:  # not if nothing was written
        files = files.filter(F.col("kind") == kind)
    return files.select("path", F.col("content").alias("payload"))


def write_large_values(table: DataFrame, path: str) -> None:
    """Parquet files in small row groups: a writer keeps a whole group in memory, and long texts fill it."""
    with shuffles_freed(table.sparkSession):
        table.write.option("parquet.block.size", 16 << 20).parquet(path)


class BlobFolder:
    """Files of ``write_blobs`` as seen by a Python worker.

    A folder with a plain path is shared by all machines and used where it is.
    Spark copies any other to the executors, once for each.
    """

    def __init__(self, spark: SparkSession, path: str):
        url = urlparse(path)
        self.path, self.copied = unquote(url.path), url.scheme not in ("", "file")
        if self.copied:
            spark.sparkContext.addFile(path, recursive=True)

    def map(self, kind: int) -> dict[int, np.ndarray]:
        """The bytes of every file of a kind, by bucket, mapped into memory."""
        top = SparkFiles.get(os.path.basename(self.path)) if self.copied else self.path
        files = glob.glob(f"{glob.escape(top)}/kind={kind}/bucket=*/part-*")
        return {int(re.search(r"/bucket=(\d+)/", f)[1]): np.memmap(f, np.uint8, "r") for f in files}
