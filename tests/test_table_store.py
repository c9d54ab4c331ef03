"""Stored tables: merges by bucket, joint writes, loads, restores, and jobs that keep tables current day by day."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.fixtures import touches
from touchcredit.operators import credit as C
from touchcredit.operators import journeys as J
from touchcredit.operators import markov as M
from touchcredit.plans import jobs
from touchcredit.plans.attribution import model_comparison_from
from touchcredit.session import fresh_folder
from touchcredit.sources.catalog import TableStore, register_files
from touchcredit.sources.clustering import clustered, file_ranges
from touchcredit.sources.tables import FEED_SCHEMA


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def place(spark):
    return fresh_folder(spark, "test-store"), f"t_{uuid.uuid4().hex[:8]}"


@pytest.fixture()
def store(spark, place):
    return TableStore.open(spark, *place)


def test_merge_leaves_other_buckets_alone(spark, store):
    store.save(spark.range(200).selectExpr("cast(id AS string) AS k", "id AS v"), "t", keys=["k"])
    before = store.files("t")
    source = spark.createDataFrame([("7", -7), ("new", 1), (None, 2)], "k string, v long")
    merged = store.upsert(source, "t", ["k"])
    kept = before & store.files("t")
    assert len(before) - 3 <= len(kept) < len(before)
    assert {r.k: r.v for r in merged.collect()} == {**{str(i): i for i in range(200)}, "7": -7, "new": 1, None: 2}
    assert rows(store.touched("t", source.select("k"))) == rows(source)
    store.delete("t", source.select("k"))
    assert store.num_rows("t") == store.table("t").count() == 199
    with pytest.raises(ValueError):
        store.upsert(source, "t", ["v"])


def test_a_table_stays_in_place_when_compared_with_few_keys(spark, store):
    store.save(spark.range(200).selectExpr("cast(id AS string) AS k", "id AS v"), "t", keys=["k"])
    found = store.touched("t", spark.createDataFrame([("7",), ("7",), (None,)], "k string").localCheckpoint())
    assert rows(found) == [("7", 7)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_writes_count_together_or_not_at_all(spark, place):
    store = TableStore.open(spark, *place)
    one = spark.createDataFrame([(1,)], "v int")
    store.save(one, "a")
    with pytest.raises(RuntimeError), store.together():
        store.append(one, "a")
        store.save(one, "b")
        assert store.table("a").count() == 2  # read as written so far
        raise RuntimeError("stopped")
    for seen in (store, TableStore.open(spark, *place)):
        assert seen.table("a").count() == 1 and not seen.exists("b")
    with store.together():
        store.append(one, "a")
        store.save(one, "b")
    again = TableStore.open(spark, *place)
    assert again.table("a").count() == 2 and again.table("b").count() == 1
    assert spark.table(f"{place[1]}.a").count() == 2


def test_versions_and_restore(spark, store):
    store.save(spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "k string, v int"), "t", keys=["k"])
    store.upsert(spark.createDataFrame([("a", 1), ("b", 3)], "k string, v int"), "t", ["k"])
    store.restore("t", 0)
    assert rows(store.changes("t")) == [(0, "CREATE", 3, 3, 0), (1, "MERGE", 3, 1, 1), (2, "RESTORE", 3, 1, 1)]
    assert rows(store.table("t")) == rows(store.table("t", version=0)) != rows(store.table("t", version=1))


def test_registered_files_stay(spark, place):
    spark.createDataFrame([("a", 1)], "k string, v int").write.parquet(place[0])
    for _ in range(2):
        assert rows(register_files(spark, place[1], "theirs", place[0])) == [("a", 1)]
    spark.sql(f"DROP TABLE {place[1]}.theirs")
    assert spark.read.parquet(place[0]).count() == 1


# Made-up landed files: quoted line feeds, a carriage return, a blank line, a file without a last line feed, a repeated file.
FILES = {"a.csv": b"uid,time\nu1,\"x\ny\",z\r\n\nlast line\n", "b.csv": b"one\ntwo\n" * 40, "c.csv": b"only", "d.csv": b"one\ntwo\n" * 40}


def test_lookups_read_few_files(spark, store):
    log = spark.range(20_000).select((F.xxhash64("id") % 500).cast("string").alias("uid"),
                                     F.timestamp_seconds(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(90 * 86_400))).alias("time"))
    stored = store.save(clustered(log, ["uid", "time"], files=64), "log")
    assert stored.count() == 20_000 and rows(stored.agg(F.sum(F.xxhash64("uid", "time").cast("decimal(38,0)")))) == \
        rows(log.agg(F.sum(F.xxhash64("uid", "time").cast("decimal(38,0)"))))
    files = file_ranges(stored, ["uid", "time"]).collect()
    assert len(files) >= 60
    for uid in ("-13", "250", "499"):
        assert sum(f.min_uid <= uid <= f.max_uid for f in files) <= len(files) // 3
    for day in (3, 45, 88):
        start, end = (dt.datetime(1970, 1, 1) + dt.timedelta(days=d) for d in (day, day + 1))
        assert sum(f.min_time < end and f.max_time >= start for f in files) <= len(files) // 3


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up log and landed lines of three days; the second day repeats a line, the third holds nothing that is accepted.
LOG = [("u1", at(1), "i", "A", 0), ("u1", at(1, 5), "i", "B", 1), ("u2", at(1), "i", "B", 0), ("u3", at(2), "i", "C", 1), (None, at(1), "i", "A", 1)]
FEED = [("1.csv", at(3), 1, "u1,2024-01-02 00:00:00,i,C,0"), ("1.csv", at(3), 2, "u4,2024-01-02 00:00:00,i,A,1"),
        ("2.csv", at(4), 1, "u2,2024-01-01 03:00:00,i,A,1"), ("2.csv", at(4), 2, "u2,2024-01-01 03:00:00,i,A,1"), ("3.csv", at(5), 1, "u5,n/a,i,A,1")]


def test_daily_refresh_equals_a_rebuild(spark, store, place, monkeypatch):
    log, feed = touches(spark, LOG), spark.createDataFrame(FEED, FEED_SCHEMA)
    jobs.load_bronze(store, log)
    jobs.store_journeys(store, J.user_journeys(log))
    jobs.start_credit(store)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # the first day's data is written, its history rows are not
        patched.setattr(TableStore, "_record", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.refresh_daily(store, feed)
    store = TableStore.open(spark, *place)
    shares = jobs.refresh_daily(store, feed)
    loaded = list(LOG)
    more = {3: [("u1", at(2), "i", "C", 0), ("u4", at(2), "i", "A", 1)], 4: [("u2", at(1, 3), "i", "A", 1)] * 2, 5: []}
    for day, new in more.items():
        loaded += new
        today = shares.where(F.col("load_date") == F.lit(dt.date(2024, 1, day))).drop("load_date")
        assert rows(today) == rows(model_comparison_from(touches(spark, loaded)))
    whole = touches(spark, loaded)
    assert rows(jobs.bronze_touches(store)) == rows(whole)
    assert rows(store.table(jobs.GOLD_JOURNEYS)) == rows(J.user_journeys(whole).drop("channels"))
    assert rows(store.table(jobs.TRANSITION_COUNTS)) == rows(M.transition_counts(whole))
    versions = store.history().count()
    assert rows(jobs.refresh_daily(store, feed)) == rows(shares) and store.history().count() == versions


def test_daily_merges_and_user_removal(spark, store):
    log, feed = touches(spark, LOG), spark.createDataFrame(FEED, FEED_SCHEMA)
    jobs.load_bronze(store, log)
    jobs.store_journeys(store, J.user_journeys(log))
    merged = jobs.merge_daily(store, feed)
    assert rows(merged) == [(dt.date(2024, 1, 3), 1, 1, 5, 1, 1), (dt.date(2024, 1, 4), 0, 1, 5, 1, 0), (dt.date(2024, 1, 5), 0, 0, 5, 0, 0)]
    jobs.start_credit(store)
    before = jobs.bronze_touches(store)
    moved = {(r.attribution_model, r.channel): r for r in jobs.remove_users(store, spark.createDataFrame([("u2",)], "uid string")).collect()}
    left = before.where("uid IS NULL OR uid != 'u2'")
    expected = {(r.attribution_model, r.channel): r.share for r in
                C.exact_shares(C.single_touch_credits(J.journey_summary(left)), M.transition_counts(left)).collect()}
    assert {k: r.share_after for k, r in moved.items() if r.share_after is not None} == pytest.approx(expected)
    assert {k[1]: r.touches_removed for k, r in moved.items()} == {"A": 2, "B": 1, "C": 0}
    assert rows(jobs.bronze_touches(store)) == rows(left)
    assert rows(store.table(jobs.GOLD_JOURNEYS)) == rows(J.user_journeys(left).drop("channels"))


def test_reset_removes_feed_loads(spark, store):
    jobs.load_bronze(store, touches(spark, LOG))
    jobs.ingest_feed(store, spark.createDataFrame(FEED, FEED_SCHEMA))
    with pytest.raises(FileExistsError):
        jobs.load_bronze(store, touches(spark, LOG))
    assert rows(jobs.load_bronze(store, touches(spark, LOG), reset=True)) == rows(touches(spark, LOG))
