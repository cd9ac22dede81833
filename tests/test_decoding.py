"""Bodies are decoded once, after they are spread over the cluster, and only whole ones are accepted."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from ledgerline.operators import ads, calls
from ledgerline.sources.tables import REPLIES_PER_TASK, spread


def _below_repartition(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" in plan and "from_json" in plan.split("Repartition")[0]
    return plan.split("Repartition", 1)[1]


def _write(spark, folder, columns):
    path = f"{folder}/landed"
    spark.range(3).select(*columns).write.parquet(path)
    return spark.read.parquet(path).repartition(4)


def test_call_bodies_are_decoded_after_the_spread(spark, workdir):
    body = F.lit("[]").alias("body")
    rows = _write(spark, workdir, [F.col("id").alias("batch_id"), F.col("id").alias("date_from"),
                                   F.col("id").alias("date_to"), F.current_timestamp().alias("fetched_at"), body])
    assert "from_json" not in _below_repartition(calls.parse_call_batches(rows))


def test_ad_bodies_are_decoded_after_the_spread(spark, workdir):
    body = F.lit("{}").alias("body")
    rows = _write(spark, workdir, [F.col("id").alias("response_id"), F.lit("a").alias("project"),
                                   F.lit("2020-01-01").alias("date_from"), F.lit("2020-01-01").alias("date_to"),
                                   F.current_timestamp().alias("fetched_at"), body])
    assert "from_json" not in _below_repartition(ads.stats_days(rows))


def test_tasks_grow_in_number_with_the_landed_replies(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == cores
    assert spread(spark.range(0, 5 * cores * REPLIES_PER_TASK, 1, cores)).rdd.getNumPartitions() == 5 * cores


def test_reasons_of_damaged_bodies(spark):
    # Deliberately damaged bodies.
    bodies = ['[{"start": 5}] junk', "[null]", '[{"start": -5}]', '[{"start": "x"}]', "[] \n", '{"start": 1}']
    rows = spark.createDataFrame([(i, 0, 1, None, b) for i, b in enumerate(bodies)],
                                 "batch_id long, date_from long, date_to long, fetched_at timestamp, body string")
    found = {r.batch_id: r.reason for r in calls.decode_batches(rows).collect()}
    assert found == {0: "bad_json", 1: "bad_json", 2: None, 3: "bad_start", 4: None, 5: "bad_json"}
