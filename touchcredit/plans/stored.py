"""Stored-table jobs over a folder of tables, as (spark, data_dir) -> DataFrame.

Each call opens a fresh database in a new folder under the session's shared
work folder (``spark.checkpoint.dir``), runs the job and returns the stored
result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import journeys as J
from touchcredit.operators import markov as M
from touchcredit.operators import reports as R
from touchcredit.plans import jobs
from touchcredit.plans.attribution import model_comparison_from
from touchcredit.session import fresh_folder, settle
from touchcredit.sources.catalog import TableStore
from touchcredit.sources.clustering import clustered, file_ranges
from touchcredit.sources.tables import (
    TOUCH_FIELDS, read_attribution_snapshot, read_campaigns, read_journey_snapshot, read_touch_feed, read_touchpoints,
)


def open_store(spark: SparkSession, label: str = "attribution") -> TableStore:
    """A new, empty attribution database for one run."""
    return TableStore.open(spark, fresh_folder(spark, label), f"attribution_{uuid.uuid4().hex[:10]}")


def bronze_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_bronze(open_store(spark), read_touchpoints(spark, data_dir))


def journey_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark)
    jobs.load_bronze(store, read_touchpoints(spark, data_dir))
    return jobs.build_gold_journeys(store)


def touch_attribution_build(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark)
    jobs.load_bronze(store, read_touchpoints(spark, data_dir))
    jobs.build_gold_journeys(store)
    return jobs.build_touch_attribution(store)


def markov_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark)
    store.save(read_attribution_snapshot(spark, data_dir), jobs.GOLD_ATTRIBUTION)
    jobs.load_bronze(store, read_touchpoints(spark, data_dir))
    return jobs.markov_merge(store, jobs.bronze_touches(store))


def spend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark)
    return jobs.spend_report(store, read_campaigns(spark, data_dir), read_touchpoints(spark, data_dir))


def journey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark)
    jobs.store_journeys(store, read_journey_snapshot(spark, data_dir))
    source = J.user_journeys(read_touchpoints(spark, data_dir)).drop("channels")
    return store.upsert(source, jobs.GOLD_JOURNEYS, ["uid"])


def attribution_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark)
    store.save(read_attribution_snapshot(spark, data_dir), jobs.GOLD_ATTRIBUTION)
    source = model_comparison_from(read_touchpoints(spark, data_dir))
    return store.upsert(source, jobs.GOLD_ATTRIBUTION, ["attribution_model", "channel"])


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot as ``journeys``, merge rebuilt journeys into it twice, list its history."""
    store = open_store(spark)
    store.save(read_journey_snapshot(spark, data_dir), "journeys")
    source = J.user_journeys(read_touchpoints(spark, data_dir)).drop("channels")
    store.upsert(source, "journeys", ["uid"])
    store.upsert(source, "journeys", ["uid"])
    return store.history("journeys").orderBy("version")


def stored_tables_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store three tables, merge into two of them in a second run, and report what a third run finds.

    The runs share the storage location only.
    """
    root, name = fresh_folder(spark, "attribution"), f"attribution_{uuid.uuid4().hex[:10]}"
    store = TableStore.open(spark, root, name)
    jobs.load_bronze(store, read_touchpoints(spark, data_dir))
    jobs.store_journeys(store, read_journey_snapshot(spark, data_dir))
    store.save(read_attribution_snapshot(spark, data_dir), jobs.GOLD_ATTRIBUTION)
    store = TableStore.open(spark, root, name)
    touches = jobs.bronze_touches(store)
    store.upsert(J.user_journeys(touches).drop("channels"), jobs.GOLD_JOURNEYS, ["uid"])
    store.upsert(model_comparison_from(touches), jobs.GOLD_ATTRIBUTION, ["attribution_model", "channel"])
    store = TableStore.open(spark, root, name)
    last = store.history().groupBy("table_name").agg(F.max_by(F.struct("version", "operation"), "version").alias("last"))
    counts = [store.table(t).agg(F.lit(t).alias("table_name"), F.count("*").alias("num_rows"))
              for t in (jobs.BRONZE, jobs.GOLD_JOURNEYS, jobs.GOLD_ATTRIBUTION)]
    return (reduce(DataFrame.union, counts).join(last, "table_name")
            .select("table_name", "last.version", "last.operation", "num_rows"))


def attribution_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored journeys and credit from newly landed files."""
    store = open_store(spark)
    jobs.load_bronze(store, read_touchpoints(spark, data_dir))
    jobs.store_journeys(store, read_journey_snapshot(spark, data_dir))
    store.save(read_attribution_snapshot(spark, data_dir), jobs.GOLD_ATTRIBUTION)
    return jobs.refresh_attribution(store, read_touch_feed(spark, data_dir))


def campaign_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.insert_campaign(open_store(spark), read_campaigns(spark, data_dir))


def touch_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark)
    jobs.ingest_feed(store, read_touch_feed(spark, data_dir))
    return store.table(jobs.BRONZE).select("file_name", "line_no", *TOUCH_FIELDS)


def journey_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark)
    jobs.load_bronze(store, read_touchpoints(spark, data_dir))
    jobs.store_journeys(store, read_journey_snapshot(spark, data_dir))
    with store.together():
        return jobs.refresh_journeys(store, jobs.ingest_feed(store, read_touch_feed(spark, data_dir)))


def attribution_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed ingest, bronze, gold journeys, three-model credit, cost per acquisition, budget proposal."""
    store = open_store(spark)
    jobs.load_bronze(store, read_touchpoints(spark, data_dir))
    jobs.ingest_feed(store, read_touch_feed(spark, data_dir))
    jobs.build_gold_journeys(store)
    jobs.build_touch_attribution(store)
    touches = jobs.bronze_touches(store)
    counts = settle(M.journey_counts(touches))
    jobs.markov_merge(store, touches, counts=counts)
    jobs.spend_report(store, read_campaigns(spark, data_dir), touches, counts=counts)
    return store.table("spend_optimization_final")


def daily_journey_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging each day's feed into the stored journeys changes, on top of a merge of the whole log."""
    store = open_store(spark)
    touchpoints = read_touchpoints(spark, data_dir)
    jobs.load_bronze(store, touchpoints)
    jobs.store_journeys(store, read_journey_snapshot(spark, data_dir))
    store.upsert(J.user_journeys(touchpoints), jobs.GOLD_JOURNEYS, ["uid"])
    return jobs.merge_daily(store, read_touch_feed(spark, data_dir))


def daily_attribution_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All models' channel credit as of each day on which feed files arrived."""
    store = open_store(spark)
    jobs.load_bronze(store, read_touchpoints(spark, data_dir))
    jobs.store_journeys(store, J.user_journeys(jobs.bronze_touches(store)))
    jobs.start_credit(store)
    return jobs.refresh_daily(store, read_touch_feed(spark, data_dir))


def automated_user_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove users with abnormally many touches from the stored tables, and compare the credit before and after."""
    store = open_store(spark)
    jobs.load_bronze(store, read_touchpoints(spark, data_dir))
    touches = jobs.bronze_touches(store)
    jobs.store_journeys(store, J.user_journeys(touches))
    jobs.start_credit(store)
    return jobs.remove_users(store, R.long_journey_users(touches, threshold=200).where("uid IS NOT NULL"))


def table_version_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store journeys, merge into them, restore the first version, and list what each write changed."""
    store = open_store(spark)
    jobs.store_journeys(store, read_journey_snapshot(spark, data_dir))
    store.upsert(J.user_journeys(read_touchpoints(spark, data_dir)), jobs.GOLD_JOURNEYS, ["uid"])
    store.restore(jobs.GOLD_JOURNEYS, 0)
    return store.changes(jobs.GOLD_JOURNEYS)


def touch_log_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log by user and time together, look up the first and last user and day, and count the files that takes."""
    store = open_store(spark)
    log = store.save(clustered(read_touchpoints(spark, data_dir), ["uid", "time"], files=80), "touch_log")
    files = settle(file_ranges(log, ["uid", "time"]))
    total = files.count()
    ends = files.agg(F.min("min_uid"), F.max("max_uid"), F.to_date(F.min("min_time")), F.to_date(F.max("max_time"))).first()
    day = F.to_date("time")
    found = []
    for lookup, value, column, low, high in (*[("user", v, F.col("uid"), F.col("min_uid"), F.col("max_uid")) for v in sorted({*ends[:2]} - {None})],
                                             *[("day", v, day, F.to_date("min_time"), F.to_date("max_time")) for v in sorted({*ends[2:]} - {None})]):
        read = files.where((low <= F.lit(value)) & (high >= F.lit(value))).count()
        found.append(log.where(column == F.lit(value)).agg(
            F.lit(lookup).alias("lookup"), F.lit(str(value)).alias("value"), F.count("*").alias("num_rows"),
            F.lit(read).cast("long").alias("files_read"), F.lit(total).cast("long").alias("files_total")))
    return reduce(DataFrame.unionByName, found)
