"""Where the warehouse keeps its tables.

Stored tables are Parquet directories below one root (by default the session's
``spark.sql.warehouse.dir``, which on a cluster is shared storage) and are
registered in the session catalog under a schema such as ``dwh``. Each rebuild
writes a new folder and then points the name at it; earlier folders stay, so
results read from them remain valid until someone clears them.

Plain Parquet has no MERGE and cannot overwrite a table that the same query
reads. State that is updated from its own previous contents is therefore kept
in one of two forms:

* :class:`VersionedTable` (customer history, corrected orders): each state is
  written to a new version directory and readers take the newest version
  whose write committed;
* :class:`KeyBlockTable` (the merged sales fact): the table is partitioned
  into blocks of consecutive keys and a merge rewrites only the blocks its
  batch touches.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_CATALOG = threading.Lock()


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath)]


def file_versions(spark: SparkSession, path: str) -> list[str]:
    """Name, length and change time of the files at ``path``, a file or a folder."""
    fs, hpath = _fs(spark, path)
    return sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}"
                  for s in fs.listStatus(hpath))


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class Warehouse:
    """A root folder plus schema names (raw_data, dwh, snapshots, ...)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/") + "/shelfwise"

    def path(self, schema: str, name: str) -> str:
        return f"{self.root}/{schema}/{name}"

    def publish_table(self, df: DataFrame, name: str, schema: str = "dwh",
                      partition_by: tuple[str, ...] = (), source: str = "") -> DataFrame:
        """Store ``df`` as the table's new state and return it read back.

        Each call writes a folder of its own and then points the catalog name at
        it, so readers of an earlier state and parallel runs are not disturbed.
        ``source`` notes which input the table was built from.
        """
        path = f"{self.path(schema, name)}/{uuid.uuid4().hex}"
        writer = df.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.register(path, name, schema, bool(partition_by), source)
        return self.spark.read.parquet(path)

    def register(self, path: str, name: str, schema: str,
                 partitioned: bool = False, source: str = "") -> None:
        spark = self.spark
        qualified = _quote(f"{schema}.{name}")
        with _CATALOG:  # the name is dropped and created in two steps
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(schema)}")
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}' "
                      f"TBLPROPERTIES ('built.from' = '{source}')")
            if partitioned:
                spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")

    def built_from(self, name: str, schema: str = "dwh") -> str | None:
        """What the stored table was built from as noted with it, None if it is absent."""
        if not self.spark.catalog.tableExists(f"{schema}.{name}"):
            return None
        noted = {r["key"]: r["value"] for r in
                 self.spark.sql(f"SHOW TBLPROPERTIES {_quote(f'{schema}.{name}')}").collect()}
        return noted.get("built.from", "")

    def as_it_stands(self, name: str, source: str, schema: str = "dwh") -> DataFrame | None:
        """The stored table, or None if absent or built from another source."""
        if self.built_from(name, schema) not in ("", source):
            return None
        self.spark.catalog.refreshTable(f"{schema}.{name}")
        return self.table(name, schema)

    def table(self, name: str, schema: str = "dwh") -> DataFrame:
        return self.spark.table(f"{schema}.{name}")

    def versioned(self, name: str, schema: str = "dwh") -> "VersionedTable":
        return VersionedTable(self.spark, self.path(schema, name))

    def publish_view(self, query: str, name: str, schema: str = "staging") -> DataFrame:
        """Keep a query in the catalog as a view; whoever reads it gets current rows.

        The view belongs to the catalog, not to the session, so other sessions see it,
        and with a shared metastore later applications too.
        """
        qualified = _quote(f"{schema}.{name}")
        with _CATALOG:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(schema)}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {query}")
        return self.spark.table(qualified)

    def append_load(self, rows: DataFrame, load: str, name: str, schema: str = "raw_data") -> None:
        """Add ``rows`` to a table that grows by named loads; a finished load is kept as it is.

        Every load is one partition. It enters the catalog after its files are complete,
        so readers see all of it or nothing, and sessions that have read the table before
        see it too. A load that was interrupted is written again.
        """
        root = self.path(schema, name)
        if not path_exists(self.spark, f"{root}/load={load}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(f"{root}/load={load}")
        qualified = _quote(f"{schema}.{name}")
        with _CATALOG:
            loads = [load]
            if self.built_from(name, schema) != root:  # not yet named, or named elsewhere
                loads = self.loads(name, schema)
                columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema)
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(schema)}")
                self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
                self.spark.sql(f"CREATE TABLE {qualified} ({columns}, `load` STRING) USING parquet "
                               f"PARTITIONED BY (`load`) LOCATION '{root}' "
                               f"TBLPROPERTIES ('built.from' = '{root}')")
            parts = " ".join(f"PARTITION (`load` = '{done}')" for done in loads)
            self.spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS {parts}")

    def loads(self, name: str, schema: str = "raw_data") -> list[str]:
        """Names of the finished loads of a table."""
        root = self.path(schema, name)
        return [child.removeprefix("load=") for child in list_children(self.spark, root)
                if child.startswith("load=") and path_exists(self.spark, f"{root}/{child}/_SUCCESS")]


def stored(frame: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    This cuts the lineage: what follows reads the files and survives lost
    executors. Each call writes a new folder, so nothing published is touched.
    """
    path = f"{checkpoint_dir(frame.sparkSession)}/tables/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


_VERSION = re.compile(r"^v=(\d{9})$")


class VersionedTable:
    """A table kept as numbered, immutable versions under one folder.

    ``commit`` writes a new version and ``latest`` reads the newest one whose
    write finished (Spark's ``_SUCCESS`` marker). A version may carry a small
    JSON note, such as the last capture or batch it includes, written before
    the data so that a committed version always has its note. A failed write
    leaves an unmarked folder that readers skip and the next commit replaces.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self) -> list[int]:
        done = []
        for child in list_children(self.spark, self.path):
            match = _VERSION.match(child)
            if match and path_exists(self.spark, f"{self.path}/{child}/_SUCCESS"):
                done.append(int(match.group(1)))
        return sorted(done)

    def latest_number(self) -> int | None:
        numbers = self._numbers()
        return numbers[-1] if numbers else None

    def note(self, number: int | None = None) -> dict | None:
        number = self.latest_number() if number is None else number
        if number is None:
            return None
        note_path = f"{self.path}/v={number:09d}.json"
        if not path_exists(self.spark, note_path):
            return {}
        return json.loads(read_text(self.spark, note_path))

    def latest(self) -> DataFrame | None:
        number = self.latest_number()
        if number is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={number:09d}")

    def commit(self, df: DataFrame, note: dict | None = None) -> int:
        number = (self.latest_number() or 0) + 1
        if note is not None:
            write_text(self.spark, f"{self.path}/v={number:09d}.json",
                       json.dumps(note, sort_keys=True, default=str))
        df.write.mode("overwrite").parquet(f"{self.path}/v={number:09d}")
        return number


class KeyBlockTable:
    """A table partitioned into blocks of consecutive key values, merged in place.

    A merge reads only the blocks its batch touches, combines them with the
    batch, and replaces those blocks (dynamic partition overwrite). The merged
    rows are first written to a staging folder below the checkpoint folder, so
    the table is never overwritten by a query that reads it. A note of applied
    batches is written after the data; a merge that stops before its note is
    simply run again, which is safe when ``combine`` is idempotent (e.g.
    latest row per key under a total order). Keys that arrive roughly in order
    (order ids) keep each batch to a few blocks.
    """

    def __init__(self, spark: SparkSession, path: str, key: str,
                 block_size: int = 1_000_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.block_size = block_size

    @property
    def _note_path(self) -> str:
        return f"{self.path}/_merge_note.json"

    def note(self) -> dict:
        if not path_exists(self.spark, self._note_path):
            return {}
        return json.loads(read_text(self.spark, self._note_path))

    def block(self):
        return F.floor(F.col(self.key) / F.lit(self.block_size)).cast("long")

    def read(self) -> DataFrame | None:
        if not path_exists(self.spark, self._note_path):
            return None
        return self.spark.read.parquet(self.path).drop("_block")

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame],
              note: dict, staging_root: str) -> None:
        """Replace the blocks ``batch`` touches with ``combine(old rows + batch)``."""
        rows = batch.withColumn("_block", self.block())
        exists = path_exists(self.spark, self._note_path)
        if exists:
            blocks = [r[0] for r in rows.select("_block").distinct().collect()]
            old = (self.spark.read.parquet(self.path)
                   .filter(F.col("_block").isin(blocks)).select(*rows.columns))
            rows = old.unionByName(rows)
        merged = combine(rows.drop("_block")).withColumn("_block", self.block())
        staging = None
        if exists:
            # The merge reads the table, so it is staged before replacing blocks.
            staging = f"{staging_root}/{uuid.uuid4().hex}"
            merged.write.parquet(staging)
            merged = self.spark.read.parquet(staging)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_block").parquet(self.path))
        write_text(self.spark, self._note_path, json.dumps(note, sort_keys=True))
        if staging:
            remove_own_folder(self.spark, staging)
