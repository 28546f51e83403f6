"""Landing jobs hold no task's rows in memory, and a resumable load takes few jobs.

The tasks' memory is read from the event log of a session of its own."""

import glob
import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from velotab.schema import RAW_COLUMNS
from velotab.sources import landing

# Made-up records: only the file names matter.
LAND = """
import sys
from pyspark.sql import SparkSession
from tests.test_landing_memory import year_rows
from velotab.schema import RAW_COLUMNS
from velotab.sources import landing
from velotab.streaming import ingest

scratch = sys.argv[1]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", f"file://{scratch}/log")
    .config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.compress", "false").getOrCreate()
)
rows = year_rows(spark, 6)
landing.land_year(rows, f"{scratch}/landed", 2025)
landing.refresh_month(rows, f"{scratch}/landed", 2025, 3)
rows.select(*RAW_COLUMNS).write.parquet(f"{scratch}/arrived")
ingest.start_file_ingest(spark, f"{scratch}/arrived", f"{scratch}/ingested", f"{scratch}/checkpoint").awaitTermination()
assert landing.read_landed(spark, f"{scratch}/landed").count() == ingest.read_ingested(spark, f"{scratch}/ingested").count() == 600
assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0"
spark.stop()
"""


def year_rows(spark, months):
    month = (F.col("id") % months + 1).cast("int")
    blank = [F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS if c != "source_file"]
    rows = spark.range(100 * months).select(*blank, F.format_string("landing/z/2025/x_25%02d.csv", month).alias("source_file"), month.alias("file_month"))
    return rows.select(*RAW_COLUMNS, F.lit(2025).alias("file_year"), "file_month")


def test_landing_tasks_do_not_sort_their_rows(scratch):
    os.mkdir(f"{scratch}/log")
    subprocess.run([sys.executable, "-c", LAND, scratch], check=True, timeout=300)
    with open(glob.glob(f"{scratch}/log/*")[0]) as log:
        ends = [e for e in map(json.loads, log) if e["Event"] == "SparkListenerTaskEnd"]
    wrote = [e["Task Metrics"]["Peak Execution Memory"] for e in ends if e["Task Metrics"]["Output Metrics"]["Records Written"]]
    assert wrote and max(wrote) == 0


def test_resumable_load_lands_months_together(spark, scratch):
    def jobs(months):
        group = f"load-{months}"
        spark.sparkContext.setJobGroup(group, group)
        root, ledger = f"{scratch}/landed{months}", f"{scratch}/ledger{months}"
        assert landing.load_year_resumably(spark, year_rows(spark, months), root, ledger, 2025) == list(range(1, months + 1))
        assert landing.read_landed(spark, root).count() == 100 * months
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        assert jobs(4) - jobs(1) < 3  # not a job or more for each further month
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
