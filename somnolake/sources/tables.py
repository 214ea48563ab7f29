"""Layered tables on a shared folder: overwrite, append, insert-only merge.

Each replacement of a table is a new release: a Parquet folder
``<root>/<database>.db/<table>/release-<number>-<id>``.  The newest complete one
is the table, also under its name in the session catalog, a view
(``spark.table("silver.device_sessions")``).  The library never deletes older
releases; a lifecycle rule of the storage may, once no reader uses them.
Parquet has no transaction log, so run one pipeline per lake at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.operators.dedup import rows_not_in

BRONZE = "bronze"
QUARANTINE = "quarantine"
SILVER = "silver"
GOLD = "gold"
RESTRICTED = "phi_restricted"
AUDIT = "audit"
RELEASE = "release"


@dataclass(frozen=True)
class Lake:
    """Where the layered tables of one deployment live.

    ``root`` must be a folder every executor can reach (on a cluster, the
    shared file system or object store, never a machine-local folder).
    ``prefix`` namespaces the databases, so independent lakes can share a
    session catalog.
    """

    root: str
    prefix: str = ""
    fmt: str = "parquet"

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.database(layer)}.db/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{self.prefix}{name}"

    def ensure_database(self, spark: SparkSession, layer: str) -> str:
        db = self.database(layer)
        loc = f"{self.root.rstrip('/')}/{db}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{loc}'")
        return db

    def release(self, spark: SparkSession, layer: str, table: str) -> str | None:
        """Folder of the table's newest complete release; None before the first one.

        Spark puts ``_SUCCESS`` into a folder once all its rows are stored, so
        a release whose write failed is never read.
        """
        sc = spark.sparkContext
        marks = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, table)}/{RELEASE}-*/_SUCCESS")
        found = marks.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(marks)
        return max((f.getPath().getParent().toString() for f in found or []), default=None)

    def register(self, spark: SparkSession, layer: str, table: str, partition: dict[str, int] | None = None) -> None:
        """Let the table's name show the newest release with all files added to it.

        A caller that added one partition names it; otherwise all are looked up.
        """
        self.ensure_database(spark, layer)
        folder = self.release(spark, layer, table)
        stored = release_name(table, folder)
        if spark.catalog.tableExists(self.name(layer, stored)):
            spark.sql(f"REFRESH TABLE {self._quoted(layer, stored)}")
        else:
            spark.sql(f"CREATE TABLE {self._quoted(layer, stored)} USING {self.fmt} LOCATION '{folder}'")
            partition = None
        if partition:
            where = ", ".join(f"`{column}` = {value}" for column, value in partition.items())
            spark.sql(f"ALTER TABLE {self._quoted(layer, stored)} ADD IF NOT EXISTS PARTITION ({where})")
        elif any(c.isPartition for c in spark.catalog.listColumns(self.name(layer, stored))):
            spark.catalog.recoverPartitions(self.name(layer, stored))
        self._show(spark, layer, table, stored)

    def _show(self, spark: SparkSession, layer: str, table: str, stored: str) -> None:
        """Point the table's name, a view, to a release.

        The catalog swaps the view's query in one step, so the name always
        shows a complete release.  The release before stays in the catalog for
        readers that are still at work.
        """
        verb = "ALTER" if spark.catalog.tableExists(self.name(layer, table)) else "CREATE"
        spark.sql(f"{verb} VIEW {self._quoted(layer, table)} AS SELECT * FROM {self._quoted(layer, stored)}")
        names = spark.sql(f"SHOW TABLES IN `{self.database(layer)}` LIKE '{release_name(table)}*'").collect()
        for old in sorted(r.tableName for r in names)[:-2]:
            # These are external tables, whose files stay.
            spark.sql(f"DROP TABLE IF EXISTS {self._quoted(layer, old)}")

    def _quoted(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        folder = self.release(spark, layer, table)
        return folder is not None and path_has_data(spark, folder, self.fmt)

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """The newest release's rows; none for a table that was stored without any."""
        try:
            return spark.read.format(self.fmt).load(self.release(spark, layer, table) or self.path(layer, table))
        except AnalysisException:
            if not spark.catalog.tableExists(self.name(layer, table)):
                raise
            return spark.table(self.name(layer, table))

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: list[str] | None = None,
        bucket_by: tuple[str, int] | None = None,
    ) -> None:
        """Replace the table's rows, columns and layout with those of ``df``; creates it if missing.

        The rows go to a new release folder, and the table's name moves there
        once they are complete.  Until then readers see the old rows, also when
        the write fails, so ``df`` may read the table that it replaces.

        With ``bucket_by`` (column, buckets) rows are hash-bucketed and sorted.
        Readers through the catalog (``Lake.table``) get the bucketing as the
        scan's partitioning, so windows and aggregations keyed by the column
        run without a shuffle.
        """
        spark = df.sparkSession
        self.ensure_database(spark, layer)
        last = self.release(spark, layer, table)
        number = int(last.rsplit("-", 2)[1]) + 1 if last else 1
        if partition_by:
            writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        elif bucket_by:
            column, buckets = bucket_by
            # Partitioned like the buckets, each bucket becomes one file.
            writer = df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
        else:
            writer = df.write
        folder = f"{self.path(layer, table)}/{RELEASE}-{number:08d}-{uuid4().hex[:8]}"
        stored = release_name(table, folder)
        writer.mode("overwrite").format(self.fmt).option("path", folder).saveAsTable(self.name(layer, stored))
        self._show(spark, layer, table, stored)

    def rewrite(self, spark: SparkSession, layer: str, table: str, transform, **layout) -> None:
        """Replace a stored table with ``transform(current rows)``; ``layout`` as in ``overwrite``."""
        if self.exists(spark, layer, table):
            self.overwrite(transform(self.read(spark, layer, table)), layer, table, **layout)

    def table(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """The table through the catalog when registered (keeps bucketing), else by path."""
        if spark.catalog.tableExists(self.name(layer, table)):
            return spark.table(self.name(layer, table))
        return self.read(spark, layer, table)

    def append(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> None:
        """Add rows to the newest release; creates the table if missing."""
        spark = df.sparkSession
        folder = self.release(spark, layer, table)
        if folder is None:
            self.overwrite(df, layer, table, partition_by=partition_by)
        else:
            df.write.mode("append").partitionBy(*partition_by or []).format(self.fmt).save(folder)
            self.register(spark, layer, table)

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_by: list[str]) -> None:
        """Replace those partitions that ``df`` has rows for; the others stay as they are."""
        spark = df.sparkSession
        if self.release(spark, layer, table) is None:
            self.overwrite(df.limit(0), layer, table, partition_by=partition_by)
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).format(self.fmt).save(self.release(spark, layer, table))
        self.register(spark, layer, table)

    def insert_only_merge(self, source: DataFrame, layer: str, table: str, key: str) -> None:
        """Insert the source rows whose ``key`` is not in the table yet; never update.

        Equivalent to ``MERGE ... WHEN NOT MATCHED THEN INSERT *``: a left
        anti-join against the target's keys, then an append.  Creates the table
        on first use; a rerun with the same source inserts nothing.
        """
        spark = source.sparkSession
        if self.exists(spark, layer, table):
            target = self.read(spark, layer, table)
            order = [c for c in target.columns if c in source.columns]
            order += [c for c in source.columns if c not in order]
            source = source.join(target.select(key), on=key, how="left_anti").select(*order)
        self.append(source, layer, table)

    def append_new_rows(self, rows: DataFrame, layer: str, table: str, day: str | None = None) -> None:
        """Append only the rows not already stored, as a multiset difference.

        A row present twice in ``rows`` and once in the table is appended once.
        No key is needed, so rows with a NULL id are handled too.  Rerunning with the same rows appends nothing.

        ``day`` names a date column to partition the table by.  Equal rows have
        equal days, so only the stored days that ``rows`` has are read.
        """
        spark = rows.sparkSession
        if self.exists(spark, layer, table):
            stored = self.read(spark, layer, table)
            if day:
                days = [r[0] for r in rows.select(day).distinct().collect()]
                stored = stored.where(F.col(day).isNull() | F.col(day).isin(days))
            rows = rows_not_in(rows, stored)
        self.append(rows, layer, table, partition_by=[day] if day else None)


def release_name(table: str, folder: str = "") -> str:
    """Name in the catalog of the release stored in ``folder``; without one, what all names of releases begin with."""
    return f"{table}_{folder.rsplit('/', 1)[-1] or RELEASE + '-'}".replace("-", "_")


def path_has_data(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` exists and holds a readable table of the format."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def lake_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their tables and stream checkpoints below it.  Only on a local
    master with the setting unset is a scratch folder created (once per
    session, remembered under ``somnolake.lake.root``); on a cluster the
    setting is required.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    remembered = spark.conf.get("somnolake.lake.root", None)
    if remembered:
        return remembered
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    root = tempfile.mkdtemp(prefix="somnolake-")
    spark.conf.set("somnolake.lake.root", root)
    spark.sparkContext.setCheckpointDir(root + "/_lineage")
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store the rows in the shared checkpoint folder and go on from there.

    Lost executors then cost a read of the stored files, not a recomputation.
    """
    lake_root(df.sparkSession)
    return df.checkpoint()


def store_by(df: DataFrame, column: str) -> DataFrame:
    """Like ``cut_lineage``, in one folder for each value of the column, so that a filter on it reads no other rows."""
    path = f"{lake_root(df.sparkSession).rstrip('/')}/by-{column}-{uuid4().hex}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_lake(spark: SparkSession, job: str) -> Lake:
    """A fresh, isolated lake for one job run below the shared root."""
    token = uuid4().hex[:12]
    return Lake(root=f"{lake_root(spark).rstrip('/')}/somnolake/{job}-{token}", prefix=f"{job}_{token}_")
