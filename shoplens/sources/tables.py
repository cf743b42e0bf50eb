"""Reading named source tables.

A ``TableSource`` stands for one source system: a folder of Parquet tables (``<root>/<name>.parquet``
or ``<root>/<name>/``), a catalog database, or a JDBC connection. Reports ask it for tables by name,
so the same report code runs on exported Parquet files, on catalog tables or on the live database.
Reads are lazy; filters and column selections of the reports reach the scan (Parquet pushdown, or
the WHERE clause sent over JDBC).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoplens.sources import storage


#: Class of SQL states that stand for a connection that couldn't be made or was lost.
CONNECTION_STATE = "08"


def _no_connection(error) -> bool:
    """Whether a Java exception, or one behind it, says that the other side couldn't be reached."""
    while error is not None:
        try:
            state = error.getSQLState() or ""
        except Py4JError:  # no error of a database
            state = ""
        if state.startswith(CONNECTION_STATE) or error.getClass().getName().startswith("java.net."):
            return True
        error = error.getCause()
    return False


def connected(action: Callable, attempts: int = 3, wait: float = 5.0):
    """What ``action`` returns, tried again after ``wait`` seconds while there is no connection; other errors pass at once."""
    for left in range(attempts - 1, -1, -1):
        try:
            return action()
        except Py4JJavaError as exc:
            if not left or not _no_connection(exc.java_exception):
                raise
            time.sleep(wait)


class TableSource:
    """Named tables of one source system."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        kind: str = "parquet",
        database: str | None = None,
        jdbc_url: str | None = None,
        jdbc_options: Mapping[str, str] | None = None,
        partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
        overrides: Mapping[str, DataFrame] | None = None,
        missing: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self.kind = kind
        self.database = database
        self.jdbc_url = jdbc_url
        self.jdbc_options = dict(jdbc_options or {})
        # JDBC parallel read per table: (column, lower bound, upper bound, number of partitions).
        self.partitioning = dict(partitioning or {})
        self.overrides = dict(overrides or {})
        self.missing = set(missing)
        self._frames: dict[str, DataFrame] = {}

    # -- construction helpers -------------------------------------------------------------------

    def with_tables(self, **frames: DataFrame) -> "TableSource":
        """A copy of this source where the given names resolve to the given DataFrames."""
        out = TableSource(
            self.spark, self.root, kind=self.kind, database=self.database, jdbc_url=self.jdbc_url,
            jdbc_options=self.jdbc_options, partitioning=self.partitioning,
            overrides={**self.overrides, **frames}, missing=tuple(self.missing - set(frames)),
        )
        return out

    def without(self, *names: str) -> "TableSource":
        """A copy of this source in which the given tables are absent (for failure handling)."""
        out = self.with_tables()
        out.missing = set(self.missing) | set(names)
        out.overrides = {k: v for k, v in self.overrides.items() if k not in names}
        return out

    # -- access ---------------------------------------------------------------------------------

    def path(self, name: str) -> str:
        if storage.exists(self.spark, f"{self.root}/{name}.parquet"):
            return f"{self.root}/{name}.parquet"
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """The table ``name``; raises ``MissingTableError`` when the source lacks it."""
        if name in self.missing:
            raise MissingTableError(name)
        if name in self.overrides:
            return self.overrides[name]
        if name in self._frames:
            return self._frames[name]
        self._frames[name] = self._load(name)
        return self._frames[name]

    def _load(self, name: str) -> DataFrame:
        try:
            if self.kind == "parquet":
                return self.spark.read.parquet(self.path(name))
            if self.kind == "catalog":
                full = f"{self.database}.{name}" if self.database else name
                return self.spark.read.table(full)
            if self.kind == "jdbc":
                reader = self.spark.read.format("jdbc").option("url", self.jdbc_url).option("dbtable", name)
                for k, v in self.jdbc_options.items():
                    reader = reader.option(k, v)
                if name in self.partitioning:
                    col, lo, hi, n = self.partitioning[name]
                    reader = (reader.option("partitionColumn", col).option("lowerBound", lo)
                              .option("upperBound", hi).option("numPartitions", n))
                return connected(reader.load)
        except AnalysisException as exc:
            raise MissingTableError(name) from exc
        raise ValueError(f"unknown source kind {self.kind!r}")

    def exists(self, name: str) -> bool:
        if name in self.missing:
            return False
        if name in self.overrides:
            return True
        try:
            self.read(name).schema
            return True
        except MissingTableError:
            return False

    def reachable(self) -> bool:
        """Whether the source itself can be reached (its folder, database or connection)."""
        if self.kind == "parquet":
            return bool(self.overrides) or (self.root is not None and storage.exists(self.spark, self.root))
        if self.kind == "catalog":
            return self.database is None or self.spark.catalog.databaseExists(self.database)
        try:
            connected(self.spark.read.format("jdbc").option("url", self.jdbc_url)
                      .option("query", "SELECT 1 AS ok").options(**self.jdbc_options).load)
            return True
        except Exception:
            return False


class MissingTableError(RuntimeError):
    """A report needs a table that its source does not have."""

    def __init__(self, name: str):
        super().__init__(f"source table not found: {name}")
        self.table = name


def parquet_source(spark: SparkSession, folder: str) -> TableSource:
    return TableSource(spark, folder)
