"""Catalog tables that are replaced atomically.

Parquet tables have no transactions, and a failed ``mode("overwrite")``
leaves the target folder empty. A :class:`TableStore` therefore writes each
new version of a table to its own folder, validates it there, and only then
points the catalog table at it (``CREATE TABLE ... LOCATION`` the first time,
``ALTER TABLE ... SET LOCATION`` afterwards). Readers of the catalog table see
either the old or the new version, never a partial one. Old versions stay in
place for readers that still hold them, until ``remove_old_versions``.

What is published is also recorded beside the table's versions. A session whose
catalog doesn't know a table (an in-memory catalog ends with its process) takes
it from the latest record.
"""

from __future__ import annotations

import json
import logging
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rinkflow.plans.columns import Col, ddl_of
from rinkflow.sinks.files import SharedFolder

log = logging.getLogger("rinkflow")

#: Folder of a table's records, beside its versions.
RECORDS = "_published"


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _version(location: str) -> str:
    """Name of the version folder that a location ends with."""
    return location.rstrip("/").rsplit("/", 1)[-1]


class TableStore:
    """Versioned Parquet tables under ``root``, registered in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "rinkflow"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        # Versions written by this store, by table, and when each of them went out of use.
        self._written: dict[str, set[str]] = {}
        self._unused_since: dict[str, float] = {}
        # A bucketed version without rows has no file that would tell its schema.
        self._schemas: dict[str, StructType] = {}
        # The database folder sits under the store root, not in the
        # session's default warehouse folder.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote(self.root)}/_catalog'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        """Whether the table was ever published, in this session or another one."""
        return self.spark.catalog.tableExists(f"{self.database}.{name}") or self._restore(name)

    def _records(self, name: str) -> SharedFolder:
        return SharedFolder(self.spark, f"{self.root}/{name}/{RECORDS}")

    def last_record(self, name: str) -> dict:
        """What was last recorded about the table; empty if it was never published."""
        records = self._records(name)
        names = [n for n in records.names() if n.endswith(".json")]
        return json.loads(records.read(names[-1])) if names else {}

    def record(self, name: str, partitions: dict[str, str] | None = None) -> None:
        """Record how to register the table, and the folders of its partitions by their SQL values."""
        create = self.spark.sql(f"SHOW CREATE TABLE {self.qualified(name)}").first()[0]
        entry = {"create": create, "partitions": partitions or {}}
        self._records(name).write(f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json", json.dumps(entry))

    def _restore(self, name: str) -> bool:
        """Register a recorded table that this session's catalog lacks."""
        entry = self.last_record(name)
        if not entry:
            return False
        self.spark.sql(re.sub(r"^CREATE TABLE \S+", lambda _: f"CREATE TABLE {self.qualified(name)}", entry["create"]))
        if entry["partitions"]:
            added = " ".join(f"PARTITION ({spec}) LOCATION '{_quote(folder)}'" for spec, folder in entry["partitions"].items())
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD {added}")
        return True

    def bucket_count(self, name: str) -> int | None:
        """Buckets that the published table ``name`` was created with, if any."""
        if not self.exists(name):
            return None
        row = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Num Buckets'").first()
        return int(row["data_type"]) if row else None

    def new_version_path(self, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
        self._written.setdefault(name, set()).add(version)
        return f"{self.root}/{name}/{version}"

    def stage(
        self,
        name: str,
        df: DataFrame,
        bucket_by: list[str] | None = None,
        buckets: int = 0,
        added: DataFrame | None = None,
    ) -> str:
        """Write ``df``, and the rows of ``added``, as a new, unpublished version; returns its folder.

        With ``bucket_by``, rows are hash-partitioned into ``buckets`` files
        by those columns (Spark's bucketing layout), so a table published
        over the folder with the same bucket spec can be joined or grouped on
        them without a shuffle. The frame is repartitioned by the same hash
        first, unless it already is, so each bucket is one file.
        """
        path = self.new_version_path(name)
        self._schemas[path] = df.schema
        try:
            if not bucket_by:
                (df if added is None else df.unionByName(added)).write.mode("errorifexists").parquet(path)
                return path
            staged = f"{name}__staged_{uuid.uuid4().hex[:8]}"
            # Added rows get files of their own, so rows read from a table
            # with the same buckets aren't shuffled to be written again.
            for rows in [df] if added is None else [df, added]:
                (
                    rows.repartition(buckets, *bucket_by)
                    .write.mode("append").bucketBy(buckets, *bucket_by)
                    .sortBy(*bucket_by)
                    .option("path", path)
                    .saveAsTable(self.qualified(staged))
                )
            # The staging entry is external: dropping it keeps the files.
            self.spark.sql(f"DROP TABLE {self.qualified(staged)}")
            return path
        finally:
            # Until it is published, the version counts as abandoned from here on.
            self._unused_since[path] = time.time()

    def read_staged(self, path: str) -> DataFrame:
        reader = self.spark.read
        return (reader.schema(self._schemas[path]) if path in self._schemas else reader).parquet(path)

    def read_bucketed(self, path: str, name: str, bucket_by: list[str], buckets: int) -> tuple[DataFrame, str]:
        """Read a bucketed, unpublished version with its bucket spec.

        The read goes through an external catalog entry (no data of its
        own); returns the frame and the entry's name, which the caller drops
        with :meth:`forget` when it is done with the frame.
        """
        entry = self.qualified(f"{name}__read_{uuid.uuid4().hex[:8]}")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.read_staged(path).schema)
        cols = ", ".join(f"`{c}`" for c in bucket_by)
        self.spark.sql(
            f"CREATE TABLE {entry} ({schema}) USING parquet CLUSTERED BY ({cols}) SORTED BY ({cols}) "
            f"INTO {buckets} BUCKETS LOCATION '{_quote(path)}'"
        )
        return self.spark.table(entry), entry

    def forget(self, entry: str) -> None:
        """Drop an external catalog entry made by :meth:`read_bucketed`;
        its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {entry}")

    def publish(
        self,
        name: str,
        path: str,
        columns: list[Col] | None = None,
        comment: str | None = None,
        bucket_by: list[str] | None = None,
        buckets: int = 0,
    ) -> None:
        """Point the catalog table ``name`` at the staged folder ``path``.

        A bucketed table keeps the bucket spec it was created with; every
        version published to it must be staged with the same spec.
        """
        table = self.qualified(name)
        before = self.location(name) if self.exists(name) else None
        if before is None:
            schema = ddl_of(columns) if columns else None
            staged = self.read_staged(path)
            if schema is None:
                schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in staged.schema)
            doc = f" COMMENT '{_quote(comment)}'" if comment else ""
            spec = ""
            if bucket_by:
                cols = ", ".join(f"`{c}`" for c in bucket_by)
                spec = f" CLUSTERED BY ({cols}) SORTED BY ({cols}) INTO {buckets} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {table} ({schema}) USING parquet{spec}{doc} LOCATION '{_quote(path)}'"
            )
        else:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quote(path)}'")
            if comment:
                self.spark.sql(f"COMMENT ON TABLE {table} IS '{_quote(comment)}'")
        self.spark.sql(f"REFRESH TABLE {table}")
        self.record(name)
        if before is not None:
            self._unused_since[f"{self.root}/{name}/{_version(before)}"] = time.time()
        self._unused_since.pop(path, None)

    def remove_old_versions(self, name: str, grace_seconds: float) -> tuple[int, int]:
        """Delete the table's versions that were replaced or abandoned at least ``grace_seconds`` ago.

        Only versions that this store wrote itself are deleted; those of other
        sessions stay. The published version always stays. Choose a grace
        period longer than any reader holds on to a replaced version. Returns
        how many versions were deleted and how many are still stored.
        """
        folder = SharedFolder(self.spark, f"{self.root}/{name}")
        current = _version(self.location(name)) if self.exists(name) else None
        stored = {n for n in folder.names() if n.startswith("v-")}
        latest = time.time() - grace_seconds
        old = {
            v for v in stored & self._written.get(name, set()) - {current}
            if self._unused_since.get(f"{self.root}/{name}/{v}", latest + 1) <= latest
        }
        for version in sorted(old):
            folder.delete(version)
            self._written[name].discard(version)
            self._unused_since.pop(f"{self.root}/{name}/{version}", None)
            log.info("deleted version %s of %s", version, name)
        return len(old), len(stored - old)

    def write(
        self,
        name: str,
        df: DataFrame,
        columns: list[Col] | None = None,
        comment: str | None = None,
    ) -> DataFrame:
        """Stage and publish in one step; returns the published table."""
        path = self.stage(name, df)
        self.publish(name, path, columns, comment)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        self.exists(name)
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise KeyError(name)
