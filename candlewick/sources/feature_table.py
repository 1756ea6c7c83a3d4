"""The feature table: Parquet in numbered versions under one root folder, or a JDBC table.

Layout: ``<root>/version=<n>/load=<m>/year=<y>/``. Every write, an append or a replacement, goes to
a load folder of its own, partitioned by the year of ``date`` (0 without a date). A load is visible
once Spark's job commit has written its ``_SUCCESS`` marker, so readers see all of its rows or none.
Readers take the loads of the highest version that has one; a replacement starts a new version and
so switches them from the old content to the new in one step. Replacing the content also gathers the
files of many small appends. A version's ``_about.json`` holds when it was published and which columns it
has besides the features. One writer at a time is assumed.

Old versions stay until ``vacuum`` is called on the table object that wrote them. Versions that other runs
wrote, and unfinished loads, are left for the operator to delete.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from candlewick.schema import FEATURE_COLUMNS, FEATURES

class FeatureTable:
    """A versioned Parquet feature table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Folders of the versions that this object started.
        self._made: dict[int, str] = {}

    def _storage(self, path: str):
        """The Hadoop file system that holds a path, and the path for it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _folders(self, pattern: str) -> list[str]:
        """Paths below the root that match a pattern; none when the root does not exist."""
        fs, path = self._storage(f"{self.root}/{pattern}")
        return [st.getPath().toString() for st in fs.globStatus(path) or []]

    def _about(self, version: int) -> dict:
        """When a version was published (microseconds since 1970) and the columns added to the features."""
        fs, path = self._storage(f"{self.root}/version={version:08d}/_about.json")
        if not fs.exists(path):
            return {"added": []}
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def added_columns(self) -> list[str]:
        """Columns that the current version has besides the features."""
        versions = self.versions()
        return self._about(versions[-1])["added"] if versions else []

    def versions(self) -> list[int]:
        """Version numbers with a committed load, ascending; empty when the root does not exist."""
        return sorted({_number(p, "version") for p in self._folders("version=*/load=*/_SUCCESS")})

    def _new_load(self, version: int) -> str:
        """A folder that no write has used, those that failed included."""
        path = f"version={version:08d}"
        last = max((_number(p, "load") for p in self._folders(f"{path}/load=*")), default=0)
        return f"{self.root}/{path}/load={last + 1:08d}"

    def exists(self) -> bool:
        return bool(self.versions())

    def _years(self) -> dict[int, list[str]] | None:
        """The current version's committed folders by year, or None when there is no table yet."""
        versions = self.versions()
        if not versions:
            return None
        path = f"version={versions[-1]:08d}"
        committed = {_number(p, "load") for p in self._folders(f"{path}/load=*/_SUCCESS")}
        years: dict[int, list[str]] = {}
        for p in self._folders(f"{path}/load=*/year=*"):
            if _number(p, "load") in committed:
                years.setdefault(_number(p, "year"), []).append(p)
        return years

    def _rows(self, folders: list[str]) -> DataFrame:
        schema = StructType(list(FEATURES.fields))
        for name in self.added_columns():
            schema.add(name, DoubleType())
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self) -> DataFrame | None:
        """The current content, or None when the table does not exist yet.

        Columns that were added to the features come after them, NULL in rows appended without them.
        """
        years = self._years()
        return None if years is None else self._rows([p for paths in years.values() for p in paths])

    def read_since(self, start) -> DataFrame | None:
        """Rows dated on or after ``start``; only the year folders that can hold them are read."""
        years = self._years()
        if years is None:
            return None
        return self._rows([p for y, paths in years.items() if y >= start.year for p in paths]).where(F.col("date") >= F.lit(start))

    def mark(self):
        """Latest stored date over all tickers, or None for a missing or empty table.

        Only the latest year's folders are scanned, and only their ``date`` column.
        """
        years = self._years()
        if not years:
            return None
        return self.spark.read.schema(FEATURES).parquet(*years[max(years)]).agg(F.max("date")).first()[0]

    def _write(self, rows: DataFrame, target: str, added: Sequence[str]) -> None:
        (
            rows.select(*FEATURE_COLUMNS, *[F.col(c).cast("double").alias(c) for c in added if c in rows.columns])
            .withColumn("year", F.coalesce(F.year("date"), F.lit(0)))
            .sortWithinPartitions("year", "ticker", "date")
            .write.partitionBy("year")
            .parquet(target)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows as they are, all or none, creating the table when absent."""
        versions = self.versions()
        if versions:
            self._write(rows, self._new_load(versions[-1]), self.added_columns())
        else:
            self.replace(rows)

    def replace(self, rows: DataFrame, added: Sequence[str] = (), published_at: dt.datetime | None = None) -> int:
        """Write ``rows`` as a new version, which readers see once it is committed.

        ``added`` names number columns to keep besides the features. ``published_at`` is now by default.
        """
        n = max((_number(p, "version") for p in self._folders("version=*")), default=0) + 1
        folder = f"{self.root}/version={n:08d}"
        published_at = published_at or dt.datetime.now(dt.timezone.utc)
        fs, path = self._storage(f"{folder}/_about.json")
        stream = fs.create(path)
        stream.write(json.dumps({"published_at": round(published_at.timestamp() * 1_000_000), "added": list(added)}).encode())
        stream.close()
        self._made[n] = folder
        self._write(rows, self._new_load(n), added)
        return n

    def _published_at(self, version: int) -> int:
        """Microseconds since 1970; for a version that doesn't say, when its first load was committed."""
        known = self._about(version).get("published_at")
        if known is not None:
            return known
        fs, pattern = self._storage(f"{self.root}/version={version:08d}/load=*/_SUCCESS")
        return min(st.getModificationTime() for st in fs.globStatus(pattern)) * 1000

    def vacuum(self, as_of: dt.datetime | None = None, retention_days: float = 30) -> DataFrame:
        """Delete the versions that were replaced at least ``retention_days`` before ``as_of`` (now by default).

        The newest version never expires. Only versions that this object wrote are deleted, so a job can
        clean up after itself but not after others; expired versions of other runs are reported with the
        rows that can still be read. Returns version, published_at, replaced_at, state ('expired', 'kept' or
        'current') and rows, one row per version that there was.
        """
        now = round((as_of or dt.datetime.now(dt.timezone.utc)).timestamp() * 1_000_000)
        versions = self.versions()
        published = [self._published_at(n) for n in versions]
        report = []
        for n, at, replaced in zip(versions, published, [*published[1:], None], strict=True):
            state = "current" if replaced is None else "expired" if now - replaced >= retention_days * 86_400_000_000 else "kept"
            if state == "expired" and n in self._made:
                fs, path = self._storage(self._made.pop(n))
                fs.delete(path, True)
            committed = [p.removesuffix("/_SUCCESS") for p in self._folders(f"version={n:08d}/load=*/_SUCCESS")]
            rows = self.spark.read.schema(FEATURES).parquet(*committed).count() if committed else 0
            report.append((n, at, replaced, state, rows))
        found = self.spark.createDataFrame(report, "version int, published_at long, replaced_at long, state string, rows long")
        return found.withColumns({c: F.timestamp_micros(c) for c in ("published_at", "replaced_at")})


def _number(path: str, folder: str) -> int:
    return int(path.rpartition(f"/{folder}=")[2].partition("/")[0])


@dataclass
class JdbcFeatureTable:
    """The feature table in a database reached through Spark's JDBC source.

    An append is written as one partition, so the database commits the batch in one transaction,
    1,000 rows per statement. The mark is computed in the database with the ``query`` option.
    """

    spark: SparkSession
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def read(self) -> DataFrame | None:
        try:
            return self._reader().option("dbtable", self.table).load()
        except Exception as e:  # the database reports a missing table in its own words
            if "not exist" in str(e).lower() or "not found" in str(e).lower():
                return None
            raise

    def read_since(self, start) -> DataFrame | None:
        df = self.read()
        return None if df is None else df.where(F.col("date") >= F.lit(start))

    def mark(self):
        """Latest stored date, or None for a missing or empty table: the next run is a first run."""
        if self.read() is None:
            return None
        df = self._reader().option("query", f"SELECT MAX(date) AS mark FROM {self.table}").load()
        return df.first()["mark"]

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def added_columns(self) -> list[str]:
        """A database table holds the features alone."""
        return []

    def replace(self, rows: DataFrame, added: Sequence[str] = ()) -> None:
        """Make ``rows`` the content; the table is emptied first, in a transaction of its own."""
        self._write(rows, "overwrite")

    def _write(self, rows: DataFrame, mode: str) -> None:
        w = rows.select(*FEATURE_COLUMNS).coalesce(1).write.format("jdbc").mode(mode).option("truncate", True)
        w = w.option("url", self.url).option("dbtable", self.table).option("batchsize", 1000)
        w = w.option("createTableColumnTypes", "ticker VARCHAR(32)")
        for k, v in self.properties.items():
            w = w.option(k, v)
        w.save()
