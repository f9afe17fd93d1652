"""The raw zone: immutable landed insight lines, partitioned by platform and run date.

Layout: ``{root}/raw/{platform}/ads/year=YYYY/month=MM/day=DD/part-*.parquet``
where the date is the run date of the pull (from the object key of the landed
file).  Lines are stored with their lineage (raw_key, line_no, run_id,
landed_at) and the payload byte for byte; nothing is parsed on the way in.

Appends are idempotent: a line already present (same raw_key and line_no) is
never written again, so a rerun or a restart after a stop leaves each line
once.  Nothing here deletes or overwrites a landed file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.session import folders_written_at_once, shuffles_freed, store

RAW_PATH_DATE = r"year=(\d{4})/month=(\d{2})/day=(\d{2})"
LINE_KEY = ["raw_key", "line_no"]

RAW_FILE_SCHEMA = (
    "raw_key string, line_no int, platform string, account_id string, run_id string, "
    "landed_at timestamp, payload string, year string, month string, day string")


def path_date_parts(raw_key: F.Column) -> dict[str, F.Column]:
    """year, month and day strings of the run date in a landed object key."""
    return {name: F.regexp_extract(raw_key, RAW_PATH_DATE, i)
            for i, name in ((1, "year"), (2, "month"), (3, "day"))}


def run_date_of(raw_key: F.Column) -> F.Column:
    """The run date in a key's ``year=/month=/day=`` path, null when absent."""
    parts = path_date_parts(raw_key)
    return F.try_to_date(F.concat_ws("-", parts["year"], parts["month"], parts["day"]), "yyyy-MM-dd")


def read_raw_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct (raw_key, line_no) with run_date; payload untouched."""
    return (lines.dropDuplicates(LINE_KEY)
            .select("raw_key", "line_no", "platform", run_date_of(F.col("raw_key")).alias("run_date"),
                    "landed_at", "run_id", "payload"))


#: Repeated keys that are sent to every task; where there are more, all lines are shuffled instead.
MOST_SENT = 2_000_000


def split_copies(lines: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """Lines whose key occurs once, and all others, which may be copies; None for a part without lines.

    Copies are few and lines long, so keys that occur twice are looked for
    first, by their hashes: then only lines with such a key need a shuffle.
    """
    key = F.xxhash64(*LINE_KEY)
    repeated = store(lines.select(key.alias("_key")).groupBy("_key").count().filter("count > 1").select("_key"), "repeated-keys")
    if not (found := repeated.count()):
        return lines, None
    if found > MOST_SENT:
        return None, lines
    marked = lines.withColumn("_key", key)
    return (marked.join(F.broadcast(repeated), "_key", "left_anti").drop("_key"),
            marked.join(F.broadcast(repeated), "_key", "left_semi").drop("_key"))


def platform_root(root: str, platform: str) -> str:
    return os.path.join(root, "raw", platform, "ads")


def _with_path_parts(lines: DataFrame) -> DataFrame:
    parts = path_date_parts(F.col("raw_key"))
    return lines.select("raw_key", "line_no", "platform", "account_id", "run_id", "landed_at", "payload",
                        *[col.alias(name) for name, col in parts.items()])


def read_zone(spark: SparkSession, root: str, platforms: list[str] | None = None) -> DataFrame:
    """Read landed lines back from the raw zone (all platforms, or the ones given)."""
    base = os.path.join(root, "raw")
    if platforms is None:
        if not _exists(spark, base):
            return spark.createDataFrame([], RAW_FILE_SCHEMA)
        platforms = _list_dirs(spark, base)
    frames = []
    for platform in platforms:
        path = platform_root(root, platform)
        if _exists(spark, path):
            frames.append(spark.read.schema(RAW_FILE_SCHEMA).option("basePath", path).parquet(path))
    if not frames:
        return spark.createDataFrame([], RAW_FILE_SCHEMA)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


DAY = ["year", "month", "day"]


def days_of(lines: DataFrame) -> list[str]:
    """The distinct run dates of lines, as many as the calendar has days."""
    return [r[0] for r in lines.select(F.concat_ws("-", *DAY)).distinct().collect()]


def of_days(zone: DataFrame, days: list[str]) -> DataFrame:
    """Lines of some run dates; folders of other days aren't read."""
    return zone.filter(F.concat_ws("-", *DAY).isin(days))


def land_lines(spark: SparkSession, lines: DataFrame, root: str) -> int:
    """Append lines not yet in the raw zone; returns the number of platforms written.

    Lines are keyed by (raw_key, line_no); repeats in the input and lines
    already landed are skipped, so the call is safe to repeat.  Lines of a day
    are written together, by several tasks where they are many, since each
    further file costs time.
    """
    parts = [part and _with_path_parts(part) for part in split_copies(lines)]
    written = 0
    for platform in [r[0] for r in lines.select("platform").distinct().collect()]:
        alone, repeated = (part and _not_yet_in(spark, root, platform, part.filter(F.col("platform") == platform)) for part in parts)
        fresh = _union(alone, repeated and repeated.dropDuplicates(LINE_KEY))
        with shuffles_freed(spark):
            (fresh.hint("rebalance", *DAY).write.mode("append").option("compression", "zstd").partitionBy(*DAY)
             .parquet(platform_root(root, platform)))
        written += 1
    return written


def _union(first: DataFrame | None, second: DataFrame | None) -> DataFrame:
    return first.unionByName(second) if first and second else first or second


def _not_yet_in(spark: SparkSession, root: str, platform: str, lines: DataFrame) -> DataFrame:
    """Lines of a platform that the zone under ``root`` lacks; nothing is joined where it has no lines yet."""
    if not _exists(spark, platform_root(root, platform)):
        return lines
    existing = of_days(read_zone(spark, root, [platform]), days_of(lines))
    return lines.join(existing.select(*LINE_KEY), LINE_KEY, "left_anti")


def land_lists(spark: SparkSession, files: DataFrame, root: str) -> None:
    """Write each (pull_id, platform, until, content) as one file in its own folder under the day of ``until``.

    Landing a pull again replaces its file, so a rerun leaves each pull once.
    """
    dated = files.select("platform", "content", F.date_format("until", "yyyy").alias("year"),
                         F.date_format("until", "MM").alias("month"), F.date_format("until", "dd").alias("day"), "pull_id")
    for platform in [r[0] for r in files.select("platform").distinct().collect()]:
        with shuffles_freed(spark):
            (dated.filter(F.col("platform") == platform).drop("platform").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
             .partitionBy("year", "month", "day", "pull_id").text(platform_root(root, platform)))


def read_lists(spark: SparkSession, root: str) -> DataFrame:
    """(pull_id, platform, content) of all files that ``land_lists`` wrote under ``root``."""
    top = os.path.join(root, "raw")
    out = spark.createDataFrame([], "pull_id bigint, platform string, content string")
    for platform in _list_dirs(spark, top) if _exists(spark, top) else []:
        files = (spark.read.schema("value string, year string, month string, day string, pull_id bigint")
                 .option("wholetext", True).text(platform_root(root, platform)))
        out = out.unionByName(files.select("pull_id", F.lit(platform).alias("platform"), F.col("value").alias("content")))
    return out


def archive_batches(spark: SparkSession, lines: DataFrame, archive_root: str,
                    compression: str = "gzip") -> None:
    """Write a compressed archive copy of the given landed lines (originals stay)."""
    for platform in [r[0] for r in lines.select("platform").distinct().collect()]:
        fresh = _not_yet_in(spark, archive_root, platform, lines.filter(F.col("platform") == platform))
        with shuffles_freed(spark), folders_written_at_once(spark):
            (fresh.write.mode("append").option("compression", compression).partitionBy(*DAY)
             .parquet(platform_root(archive_root, platform)))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """The names of all files and folders in a folder."""
    fs, hpath = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


def rename_file(spark: SparkSession, old: str, new: str) -> None:
    """Give a file its final name; an existing file is never replaced."""
    fs, hpath = _hadoop_path(spark, old)
    if _exists(spark, new) or not fs.rename(hpath, _hadoop_path(spark, new)[1]):
        raise FileExistsError(f"{new} was written by another run")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    return _exists(spark, path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small marker file through the Hadoop file system."""
    fs, hpath = _hadoop_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
