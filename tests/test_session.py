import time

from helpers import base_row, lines_df
from leadledger.session import store
from leadledger.sources import raw_zone


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {name for name in names if name.startswith("shuffle_")}


def left_since(spark, before):
    """Shuffle files that stay for five seconds."""
    deadline = time.time() + 5
    while (left := shuffle_files(spark) - before) and time.time() < deadline:
        time.sleep(0.2)
    return left


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = spark.range(1000).repartition(3, "id")
    stored = store(table, "numbers")
    assert not left_since(spark, before)
    assert stored.count() == 1000 == store(table, "numbers").count()


def test_archived_lines_leave_no_shuffle_files(spark, scratch):
    lines = raw_zone._with_path_parts(lines_df(spark, [base_row(), base_row()]))
    platforms = lines.select("platform").distinct().count()
    before = shuffle_files(spark)
    raw_zone.archive_batches(spark, lines, scratch)
    # the list of platforms is collected by a query of its own, which may leave files of one shuffle
    assert len({name.split("_")[1] for name in left_since(spark, before)}) <= platforms
    assert raw_zone.read_zone(spark, scratch).count() == 2
