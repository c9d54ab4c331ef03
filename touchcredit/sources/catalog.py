"""A database of Parquet tables with versioned writes, keyed merges and an audit trail.

The files are all there is.  Every write makes new folders and then adds a row to the ``_history`` table, which lists
the folders, or *parts*, that make up the table from then on.  Nothing is overwritten or moved, so

* a write that stops half-way never happened: no history row names its folders, and it can be repeated;
* several tables change at once if their history rows are written in one go (``together``);
* earlier versions stay readable, and restoring one is a history row without any data;
* a merge into a table laid out in *buckets* of its key writes only the buckets that hold keys of the source,
  and the new version lists all other parts as they were.

A new process that opens the same root finds the same tables.  A single writer per database is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.session import settle

HISTORY_COLUMNS = ("table_name", "version", "operation", "num_rows", "written_at")
LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("schema", T.StringType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("parts", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("num_rows", T.LongType()),
    ]))),
])
DROPPED = "DROP"
BUCKET = "merge_bucket"
BUCKET_ROWS = 2_000_000
# So many keys are sent to all executors, so that a table isn't moved about to be compared with them.
FEW_KEYS = 500_000


def buckets_for(rows: int) -> int:
    """How many buckets suit a table that starts with so many rows: 16 at least, 16,384 at most."""
    return min(max(16, 1 << (rows // BUCKET_ROWS).bit_length()), 16_384)


class DuplicateKeyError(ValueError):
    """A merge source holds the same key more than once."""


class TableExistsError(RuntimeError):
    """A table exists and the write mode does not allow replacing it."""


@dataclass(frozen=True)
class Part:
    """A folder of files: one load, one bucket of keys, or a whole table.  ``path`` is relative to the database."""

    label: str
    path: str
    num_rows: int


@dataclass(frozen=True)
class Version:
    """A table as one write left it."""

    table_name: str
    version: int
    operation: str
    schema: T.StructType
    keys: tuple[str, ...] = ()
    buckets: int = 0
    parts: tuple[Part, ...] = field(default=())

    @property
    def num_rows(self) -> int:
        return sum(p.num_rows for p in self.parts)

    @classmethod
    def of(cls, row: T.Row) -> Version:
        return cls(row.table_name, row.version, row.operation, T.StructType.fromJson(json.loads(row.schema)), tuple(row["keys"]),
                   row.buckets, tuple(Part(*p) for p in row.parts))

    def row(self, at: _dt.datetime) -> tuple:
        return (self.table_name, self.version, self.operation, self.num_rows, at, self.schema.json(), list(self.keys), self.buckets,
                [(p.label, p.path, p.num_rows) for p in self.parts])


class TableStore:
    """Parquet tables of one database under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._current: dict[str, Version] = {}
        self._waiting: list[Version] | None = None

    # ---- database ---------------------------------------------------------
    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str = "attribution",
             reset: bool = False) -> TableStore:
        """Open the database under ``root`` with the tables that earlier runs left there, or an empty one.

        Its tables can be queried in SQL as ``database.table`` once they have rows.  ``reset`` starts over: earlier tables
        are recorded as dropped, and their files stay for whoever cleans up the storage.
        """
        store = cls(spark, root, database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        last = store._log().groupBy("table_name").agg(F.max_by(F.struct(*LOG_SCHEMA.names), "version").alias("last"))
        store._current = {r.table_name: Version.of(r["last"]) for r in last.collect()}  # one row a table
        if reset:
            for name in store.tables():
                store.drop(name)
        for name in store.tables():
            store._publish(store._current[name])
        return store

    @property
    def db_path(self) -> str:
        return f"{self.root}/{self.database}.db"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def tables(self) -> list[str]:
        return [name for name, last in self._current.items() if last.operation != DROPPED]

    def exists(self, name: str) -> bool:
        return name in self._current and self._current[name].operation != DROPPED

    def table(self, name: str, version: int | None = None, labels: Sequence[str] | None = None) -> DataFrame:
        """A table as its last write left it, or an earlier ``version``, or only the parts with the given labels."""
        known = self.state(name) if version is None else self._version(name, version)
        return self._read(known.schema, [p for p in known.parts if labels is None or p.label in labels])

    def num_rows(self, name: str) -> int:
        return self.state(name).num_rows

    def state(self, name: str) -> Version:
        """What a table consists of now.  It stays readable through ``touched`` after later writes."""
        if not self.exists(name):
            raise KeyError(f"no table {self.database}.{name}")
        return self._current[name]

    def files(self, name: str) -> set[str]:
        """The files that hold a table's rows."""
        return {r[0] for r in self.table(name).select(F.input_file_name()).distinct().collect()}

    def _read(self, schema: T.StructType, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.db_path}/{path}" for path in dict.fromkeys(p.path for p in parts)])

    # ---- history ----------------------------------------------------------
    @property
    def history_path(self) -> str:
        return f"{self.db_path}/_history"

    def _log(self) -> DataFrame:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.history_path)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.history_path)

    def _version(self, name: str, version: int) -> Version:
        found = self._log().where((F.col("table_name") == name) & (F.col("version") == version)).first()
        if found is None:
            raise KeyError(f"{self.database}.{name} has no version {version}")
        return Version.of(found)

    def history(self, name: str | None = None) -> DataFrame:
        """Audit rows: which write made which version, and how many rows the table had then."""
        log = self._log().select(*HISTORY_COLUMNS)
        return log.where(F.col("table_name") == name) if name else log

    def changes(self, name: str) -> DataFrame:
        """Per version of a table its operation and rows, and how many rows it added to and removed from the one before.

        Rows compare in all columns, NULL equal to NULL, and of equal rows each copy counts.  Parts that two versions
        share are not compared.
        """
        listed = [Version.of(r) for r in self._log().where(F.col("table_name") == name).orderBy("version").collect()]
        found = []
        for before, made in zip([None, *listed], listed):
            old, new = (before.parts if before else ()), made.parts
            sides = (self._read(made.schema, [p for p in new if p not in old]).withColumn("__side", F.lit(1))
                     .unionByName(self._read(made.schema, [p for p in old if p not in new]).withColumn("__side", F.lit(-1))))
            more = sides.groupBy(*made.schema.names).agg(F.sum("__side").alias("more"))
            found.append(more.agg(
                F.lit(made.version).cast("long").alias("version"), F.lit(made.operation).alias("operation"),
                F.lit(made.num_rows).cast("long").alias("num_rows"),
                F.coalesce(F.sum(F.greatest("more", F.lit(0))), F.lit(0)).alias("added"),
                F.coalesce(F.sum(F.greatest(-F.col("more"), F.lit(0))), F.lit(0)).alias("removed")))
        return reduce(DataFrame.unionByName, found)

    def _record(self, versions: Sequence[Version]) -> None:
        """Write the history rows that make writes count.  They are one file, so they count together or not at all."""
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = self.spark.createDataFrame([v.row(now) for v in versions], LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.history_path)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Make all writes inside count at once at the end, or none of them if it stops before.

        Inside, tables already read as written.
        """
        if self._waiting is not None:
            yield
            return
        before, self._waiting = dict(self._current), []
        try:
            yield
            waiting, self._waiting = self._waiting, None
            if waiting:
                self._record(waiting)
        except BaseException:
            self._current, self._waiting = before, None
            raise
        for name in {v.table_name for v in waiting}:
            self._publish(self._current[name])

    def _next(self, name: str) -> int:
        return self._current[name].version + 1 if name in self._current else 0

    def _commit(self, made: Version) -> None:
        if self._waiting is None:
            self._record([made])
            self._publish(made)
        else:
            self._waiting.append(made)
        self._current[made.table_name] = made

    def _publish(self, made: Version) -> None:
        """Give a table its name in SQL; one without rows has no files from which SQL could read the columns."""
        name = self.qualified(made.table_name)
        if made.operation == DROPPED or not made.parts:
            self.spark.sql(f"DROP VIEW IF EXISTS {name}")
            return
        paths = ",".join(dict.fromkeys(p.path for p in made.parts))
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{self.db_path}/{{{paths}}}`")

    # ---- writes -----------------------------------------------------------
    def _new_folder(self, name: str) -> str:
        return f"{name}/{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, name: str, label: str) -> tuple[Part, ...]:
        """Write rows into a folder of their own."""
        path, written = self._new_folder(name), Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.db_path}/{path}")
        rows = written.get["rows"]
        return (Part(label, path, rows),) if rows else ()

    def _write_buckets(self, df: DataFrame, name: str, keys: Sequence[str], buckets: int) -> tuple[Part, ...]:
        """Write rows into one folder per bucket of their key.

        Spark gathers small buckets in one task and spreads a large one over several.
        """
        path = self._new_folder(name)
        rows = df.withColumn(BUCKET, bucket_of(keys, buckets))
        rows.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{self.db_path}/{path}")
        schema = T.StructType([*df.schema.fields, T.StructField(BUCKET, T.IntegerType())])
        counts = self.spark.read.schema(schema).parquet(f"{self.db_path}/{path}").groupBy(BUCKET).count().collect()
        return tuple(Part(str(r[BUCKET]), f"{path}/{BUCKET}={r[BUCKET]}", r["count"]) for r in sorted(counts))

    def save(self, df: DataFrame, name: str, mode: str = "error", operation: str | None = None, cluster_by: str | None = None,
             partitions: int | None = None, keys: Sequence[str] = (), buckets: int = 16) -> DataFrame:
        """Write ``df`` as table ``name``.

        mode: ``error`` fails if the table exists, ``ignore`` leaves an existing table alone, ``overwrite`` replaces it
        with a new version.  ``cluster_by`` range-partitions and sorts rows by that column so that Parquet min/max
        statistics skip files on lookups by it.  With ``keys`` the table is laid out in ``buckets`` of these columns, for merges
        on them (see ``buckets_for``).
        """
        exists = self.exists(name)
        if exists and mode == "error":
            raise TableExistsError(f"table {self.database}.{name} exists; ask for a reset to replace it")
        if exists and mode == "ignore":
            return self.table(name)
        if cluster_by:
            n = partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            df = df.repartitionByRange(n, F.col(cluster_by).asc_nulls_first()).sortWithinPartitions(cluster_by)
        parts = self._write_buckets(df, name, keys, buckets) if keys else self._write(df, name, "all")
        self._commit(Version(name, self._next(name), operation or ("OVERWRITE" if exists else "CREATE"), df.schema, tuple(keys),
                             buckets if keys else 0, parts))
        return self.table(name)

    def create_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty typed table (fails if it exists)."""
        return self.save(self.spark.createDataFrame([], schema), name, mode="error")

    def _added(self, df: DataFrame, known: Version, label: str) -> tuple[Part, ...]:
        rows = df.select(*known.schema.names)
        return self._write_buckets(rows, known.table_name, known.keys, known.buckets) if known.keys \
            else self._write(rows, known.table_name, label)

    def append(self, df: DataFrame, name: str, keys: Sequence[str] = ()) -> DataFrame:
        """Add rows to a table; what it holds is not read or written again.  A missing table is created, laid out by ``keys``."""
        if not self.exists(name):
            return self.save(df, name, keys=keys)
        known = self.state(name)
        added = self._added(df, known, uuid.uuid4().hex)
        self._commit(replace(known, version=known.version + 1, operation="APPEND", parts=known.parts + added))
        return self.table(name)

    def write_load(self, df: DataFrame, name: str, load: str) -> DataFrame:
        """Add one load to a table that has a part per load; repeating a load replaces it.  The first creates the table."""
        if not self.exists(name):
            self._commit(Version(name, self._next(name), "CREATE", df.schema, parts=self._write(df, name, load)))
            return self.table(name)
        known = self.state(name)
        if known.keys:
            raise ValueError(f"table {name} is laid out by key and has no loads")
        kept = tuple(p for p in known.parts if p.label != load)
        self._commit(replace(known, version=known.version + 1, operation="APPEND", parts=kept + self._added(df, known, load)))
        return self.table(name)

    def touched(self, name: str, keys: DataFrame, at: Version | None = None) -> DataFrame:
        """The rows of a table whose key is among the rows of ``keys`` (NULL matches NULL), read from their buckets alone.

        ``at`` is an earlier ``state`` of the table.
        """
        known = at or self.state(name)
        held, few = self._holding(known, keys)
        return matched(self._read(known.schema, held), keys, known.keys or keys.columns, "left_semi", few)

    def _holding(self, known: Version, keys: DataFrame) -> tuple[list[Part], bool]:
        """The parts that can hold one of the keys, those of their buckets or all if the table has none, and if the keys are few."""
        if not known.keys:
            return list(known.parts), False
        _, held, few = self._repeats_and_buckets(keys, known.keys, known.buckets)
        return [p for p in known.parts if p.label in held], few

    def upsert(self, source: DataFrame, name: str, keys: Sequence[str], drop_stale: bool = False) -> DataFrame:
        """Merge ``source`` into table ``name`` on ``keys`` (NULL matches NULL).

        Target rows matching a source key are replaced, new keys inserted, and target rows without a match kept (or
        dropped with ``drop_stale``).  A source with a repeated key is rejected.  Merging the same source twice gives the
        same table.  If the table is laid out by these keys, only buckets with keys of the source are read and written.
        """
        known, keys = self.state(name), list(keys)
        if known.keys and list(known.keys) != keys:
            raise ValueError(f"table {name} is laid out by {known.keys}, not by {keys}")
        source = settle(source.select(*known.schema.names))
        repeats, held, few = self._repeats_and_buckets(source, keys, known.buckets)
        if repeats > 1:
            raise DuplicateKeyError(f"merge source for {name} repeats a key of {keys}")
        affected = [p for p in known.parts if not known.keys or p.label in held]
        merged = source if drop_stale else matched(self._read(known.schema, affected), source, keys, "left_anti", few).unionByName(source)
        self._replace(known, {p.path for p in (known.parts if drop_stale else affected)}, merged, "MERGE")
        return self.table(name)

    def _repeats_and_buckets(self, rows: DataFrame, keys: Sequence[str], buckets: int) -> tuple[int, set[str], bool]:
        """How often the most frequent key occurs, the labels of the buckets that the keys belong to, and if the keys are few."""
        bucket = bucket_of(keys, buckets or 1).cast("string")
        found = (rows.groupBy(*keys).agg(F.count("*").alias("n")).groupBy(bucket.alias("label"))
                 .agg(F.max("n").alias("n"), F.count("*").alias("keys")).collect())
        return max((r.n for r in found), default=0), {r.label for r in found}, sum(r["keys"] for r in found) <= FEW_KEYS

    def delete(self, name: str, keys: DataFrame) -> int:
        """Delete the rows whose key columns equal a row of ``keys`` (NULL matches NULL), and return how many went.

        Of a table laid out by key only the buckets that hold such keys are written again.
        """
        known = self.state(name)
        affected, few = self._holding(known, keys)
        kept = matched(self._read(known.schema, affected), keys, known.keys or tuple(keys.columns), "left_anti", few)
        return known.num_rows - self._replace(known, {p.path for p in affected}, kept, "DELETE").num_rows

    def _replace(self, known: Version, gone: set[str], rows: DataFrame, operation: str) -> Version:
        """A new version with ``rows`` in place of the parts at the paths ``gone``."""
        kept = tuple(p for p in known.parts if p.path not in gone)
        made = replace(known, version=known.version + 1, operation=operation, parts=kept + self._added(rows, known, "all"))
        self._commit(made)
        return made

    def restore(self, name: str, version: int) -> DataFrame:
        """Make an earlier version the current one again, as a new write.  No data is copied."""
        self._commit(replace(self._version(name, version), version=self._next(name), operation="RESTORE"))
        return self.table(name)

    def drop(self, name: str) -> None:
        """Record a table as dropped; its files and history stay."""
        self._commit(replace(self.state(name), version=self._next(name), operation=DROPPED, parts=()))


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def matched(rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str, few: bool = False) -> DataFrame:
    """Semi or anti join on ``keys``, NULL matching NULL; if the others are ``few``, ``rows`` stay where they are."""
    wanted = others.select(*[F.col(c).alias(f"__k_{c}") for c in keys])
    if few:
        wanted = F.broadcast(wanted.distinct())
    return rows.join(wanted, reduce(lambda a, b: a & b, [rows[c].eqNullSafe(wanted[f"__k_{c}"]) for c in keys]), how)


def register_files(spark: SparkSession, database: str, name: str, path: str) -> DataFrame:
    """Give Parquet files that another system wrote a table name, without copying them.

    Registering the same files again changes nothing, and dropping the table leaves them where they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{path}'")
    return spark.table(f"`{database}`.`{name}`")
