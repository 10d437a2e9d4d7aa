"""A session without any checkpoint setting."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import functions as F
from merchspark.operators.ranking import row_number_within
from merchspark.session import build_session, run_folder

spark = build_session("local[2]", shuffle_partitions=2)
ranked = row_number_within(spark.range(100), [], [F.desc("id")], "place")
assert {r.id + r.place for r in ranked.collect()} == {100}
work = run_folder(spark, "stream")
spark.range(7).write.parquet(f"{work}/in")
stream = spark.readStream.schema("id long").parquet(f"{work}/in").writeStream.format("parquet")
stream.option("checkpointLocation", f"{work}/state").trigger(availableNow=True).start(f"{work}/out").awaitTermination()
assert spark.read.parquet(f"{work}/out").count() == 7
spark.stop()
"""


def test_staged_jobs_and_streams_run_without_settings(tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
