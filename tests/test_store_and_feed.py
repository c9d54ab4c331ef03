"""Table store (upsert, history, write modes) and feed line parsing."""

import datetime as dt
import uuid

import pytest

from tests.fixtures import touches
from touchcredit.session import fresh_folder
from touchcredit.sources import feed as FD
from touchcredit.sources.catalog import DuplicateKeyError, TableExistsError, TableStore
from touchcredit.sources.tables import FEED_SCHEMA


@pytest.fixture()
def store(spark):
    return TableStore.open(spark, fresh_folder(spark, "test-store"), f"t_{uuid.uuid4().hex[:8]}")


def test_upsert_keeps_replaces_inserts_and_is_idempotent(spark, store):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), (None, 4)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30), (None, 99)], "k string, v int")
    store.save(target, "t")
    once = sorted(map(tuple, store.upsert(source, "t", ["k"]).collect()), key=repr)
    assert once == sorted([("a", 1), ("b", 20), ("c", 30), (None, 99)], key=repr)
    twice = sorted(map(tuple, store.upsert(source, "t", ["k"]).collect()), key=repr)
    assert twice == once
    ops = [(r.version, r.operation, r.num_rows) for r in store.history("t").orderBy("version").collect()]
    assert ops == [(0, "CREATE", 4), (1, "MERGE", 4), (2, "MERGE", 4)]


def test_upsert_rejects_repeated_source_key(spark, store):
    store.save(spark.createDataFrame([("a", 1)], "k string, v int"), "t")
    with pytest.raises(DuplicateKeyError):
        store.upsert(spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int"), "t", ["k"])


def test_write_modes(spark, store):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    store.save(df, "t")
    with pytest.raises(TableExistsError):
        store.save(df, "t")
    assert store.save(spark.createDataFrame([("z", 9)], "k string, v int"), "t", mode="ignore").count() == 1
    assert store.table("t").first().k == "a"


def test_partition_loads_are_idempotent(spark, store):
    rows = touches(spark, [("u", dt.datetime(2024, 1, 1), "i", "A", 0)])
    store.write_load(rows, "b", "x")
    store.write_load(rows, "b", "x")
    assert store.table("b").count() == 1


# Made-up feed lines for the test, covering the malformed forms a landed file can hold.
FEED_LINES = [
    ("f.csv", 1, "﻿UID,Time,Interaction,Channel,Conversion"),
    ("f.csv", 2, 'u1,2024-01-01 10:00:00,impression,"Partner, Co-op",0\r'),
    ("f.csv", 3, 'u2,2024-01-01T10:00:00.25Z,conversion,"Creator ""Live"" Shop", 1'),
    ("f.csv", 4, ""),
    ("f.csv", 5, "u3,2024-02-30 10:00:00,impression,Search,0"),
    ("f.csv", 6, ",2024-01-01 10:00:00,impression,Search,0"),
    ("f.csv", 7, "u4,2024-01-01 10:00:00,impression,Search"),
    ("f.csv", 8, "u5,2024-01-01 10:00:00,impression,Search,1.0"),
    ("f.csv", 9, "u6,2024-01-01 10:00:00,impression,,"),
    ("f.csv", 10, "u7,2024-01-01 23:59:60,impression,Search,0"),
]


@pytest.fixture()
def feed(spark):
    at = dt.datetime(2024, 1, 3)
    return spark.createDataFrame([(f, at, n, line) for f, n, line in FEED_LINES], FEED_SCHEMA)


def test_classify_lines(feed):
    rows = {r.line_no: r for r in FD.classify_lines(feed).collect()}
    assert rows[1].status == FD.SKIPPED and rows[4].status == FD.SKIPPED
    assert rows[2].status == FD.ACCEPTED and rows[2].channel == "Partner, Co-op"
    assert rows[3].channel == 'Creator "Live" Shop' and rows[3].conversion == 1
    assert rows[3].time == dt.datetime(2024, 1, 1, 10, 0, 0, 250000)
    assert [rows[i].reason for i in (5, 6, 7, 8, 10)] == \
        ["bad_time", "missing_uid", "field_count", "bad_conversion", "bad_time"]
    assert rows[9].status == FD.ACCEPTED and rows[9].channel is None and rows[9].conversion is None


def test_raw_and_typed_reads(feed):
    raw = {r.line_no: r for r in FD.csv_raw_read(feed).collect()}
    assert 1 not in raw and 4 not in raw
    assert raw[7].conversion is None and raw[3].conversion == " 1"
    typed = {r.line_no: r for r in FD.csv_typed_read(feed).collect()}
    assert typed[3].conversion is None and typed[8].conversion is None and typed[2].conversion == 0
    assert typed[5].time is None


def test_late_arrival(feed):
    r = FD.late_arrival_report(FD.classify_lines(feed)).first()
    assert r.accepted == 3 and r.late == 3
