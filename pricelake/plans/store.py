"""A layer store: the Parquet tables one refresh reads and writes.

Tables and layouts:

=============  ===================  =========================================
table          partitioned by       written by
=============  ===================  =========================================
payloads       (none)               append of fetched responses
bronze         ``applicable_on``    keyed upsert, affected dates rewritten
silver         ``applicable_on``    keyed upsert, affected dates rewritten
gold_state     ``report_date``      keyed upsert, affected dates rewritten
gold_trends    (none)               whole-table replace
run_log        (none)               append
quarantine     ``stage``            append of rows not held yet
metrics        (none)               append
bronze_items   ``applicable_on``    append of a stream's accepted items
bronze_base    ``applicable_on``    bronze as it was before a stream changed it
silver_base    ``applicable_on``    silver as it was before a stream changed it
kept_days      (none)               append: the days held in the two above
imports        (none)               append: where imported tables lie
=============  ===================  =========================================

Date partitions let the upsert read and rewrite only the dates a batch
touches: the batch's distinct dates, whose number the calendar bounds, become a
plain filter, so Spark skips the other folders.  Rows are dealt out by date before
they are written: a large date is split over several tasks, small dates share
one.  Rows are sorted by key, so lookups by city use row-group statistics.

Imported bronze and silver are not copied.  They are read where they lie until the
first merge, which writes the whole table; until then their files must stay.

A merge that reads the table it rewrites is first written to a staging copy
in the store; the table is then overwritten from that copy, so a lost
executor can recompute from durable inputs and re-running a stage converges.
Spark replaces the dates one by one, so a merge that stops in between is
completed from its copy (``finish_merges``) before the next stage reads.  One
process writes to a store at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.config import new_work_dir, prepare
from pricelake.operators.bronze import collapse_stored
from pricelake.operators.silver import collapse_stored_silver
from pricelake.sources.tables import read_table

# Upper bound of rows per written file, whatever the spread.
MAX_RECORDS_PER_FILE = 5_000_000
# Staging copies of merges into a table start with this.
MERGE = "merge-"

LAYOUT: dict[str, tuple[StructType, str | None, list[str]]] = {
    "payloads": (schemas.PAYLOADS, None, []),
    "bronze": (schemas.BRONZE, "applicable_on", schemas.BRONZE_KEY),
    "silver": (schemas.SILVER, "applicable_on", schemas.SILVER_KEY),
    "gold_state": (schemas.STATE_ANALYTICS, "report_date", schemas.GOLD_KEY),
    "gold_trends": (schemas.PRICE_TRENDS, None, schemas.TREND_KEY),
    "run_log": (schemas.ETL_RUNS, None, []),
    "quarantine": (schemas.QUARANTINE, "stage", []),
    "metrics": (schemas.METRICS, None, []),
    "bronze_items": (schemas.BRONZE_ITEMS, "applicable_on", []),
    "bronze_base": (schemas.BRONZE, "applicable_on", schemas.BRONZE_KEY),
    "silver_base": (schemas.SILVER, "applicable_on", schemas.SILVER_KEY),
    "kept_days": (schemas.KEPT_DAYS, None, []),
    "imports": (schemas.IMPORTS, None, []),
}

# Imported layers that are read in place, with what makes one row of each key.
IN_PLACE = {"bronze": ("bronze_prices", collapse_stored), "silver": ("silver_prices", collapse_stored_silver)}


class LayerStore:
    """Parquet tables of one refresh under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self._imports: dict[str, Row] | None = None

    @classmethod
    def create(cls, spark: SparkSession, label: str = "store") -> "LayerStore":
        """A new, empty store in a fresh folder under the shared work folder."""
        return cls(spark, new_work_dir(spark, label))

    # -- paths and file system ---------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        hpath, fs = self._fs(path)
        return bool(fs.exists(hpath))

    def _delete_own(self, path: str) -> None:
        """Remove a staging folder this store created."""
        hpath, fs = self._fs(path)
        fs.delete(hpath, True)

    # -- reads ---------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The table as stored; a table never written yet reads as empty."""
        rows, source = self.rows(name), self._unwritten_import(name)
        return IN_PLACE[name][1](rows) if source and source["keyed"] else rows

    def _unwritten_import(self, name: str) -> Row | None:
        """Where an imported table lies, until the store has a whole one of its own."""
        if name not in IN_PLACE:
            return None
        if self._imports is None:
            self._imports = {r["layer"]: r for r in self.rows("imports").collect()}
        source = self._imports.get(name)
        return source if source and not self._exists(f"{self.path(name)}/_SUCCESS") else None

    def rows(self, name: str) -> DataFrame:
        """The table's rows; those of an imported table may repeat."""
        schema, _, _ = LAYOUT[name]
        if source := self._unwritten_import(name):
            return read_table(self.spark, source["folder"], IN_PLACE[name][0])
        if not self._exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def read_dates(self, name: str, dates: DataFrame) -> DataFrame:
        """Rows of the partitions named in ``dates`` (in its column of that name)."""
        _, part, _ = LAYOUT[name]
        return self.read(name).where(F.col(part).isin(self._listed(name, dates)))

    def _listed(self, name: str, dates: DataFrame) -> list[_dt.date]:
        """The distinct dates; the calendar bounds their number, and a plain filter lets Spark skip other folders."""
        _, part, _ = LAYOUT[name]
        return [r[0] for r in dates.select(part).where(F.col(part).isNotNull()).distinct().collect()]

    def read_base(self, name: str, dates: DataFrame) -> DataFrame:
        """Rows of the given days of bronze or silver as they were when this was first asked for them.

        They may repeat if they were imported.
        """
        _, part, _ = LAYOUT[name]
        kept = self.read("kept_days").where(F.col("layer") == name).select(F.col("day").alias(part))
        new = [r[0] for r in dates.select(part).where(F.col(part).isNotNull()).distinct().subtract(kept).collect()]
        if new:
            # The days are noted last: after a stop in between, the same unchanged rows are copied again.
            rows = self.rows(name).where(F.col(part).isin(new))
            if self._unwritten_import(name):
                rows = rows.repartitionByRange(part, "city_id")
            self._put_partitions(f"{name}_base", rows)
            self.append("kept_days", self.spark.createDataFrame([(name, day) for day in new], schemas.KEPT_DAYS))
        return self.read_dates(f"{name}_base", dates)

    # -- writes --------------------------------------------------------------------------
    def _dealt(self, name: str, df: DataFrame) -> DataFrame:
        """Rows dealt out by date: large dates go to several tasks, small ones share a task."""
        schema, part, key = LAYOUT[name]
        df = df.select(*schema.fieldNames())
        return df.hint("rebalance", F.col(part)) if part and key else df

    def _sorted(self, name: str, df: DataFrame) -> DataFrame:
        schema, part, key = LAYOUT[name]
        df = df.select(*schema.fieldNames())
        return df.sortWithinPartitions(part, *[k for k in key if k != part]) if part and key else df

    def _stage(self, name: str, df: DataFrame, prefix: str = "") -> tuple[str, DataFrame]:
        schema, _, _ = LAYOUT[name]
        path = f"{self.root}/_staging/{prefix}{name}-{uuid.uuid4().hex[:12]}"
        df.select(*schema.fieldNames()).write.mode("overwrite").parquet(path)
        return path, self.spark.read.schema(schema).parquet(path)

    def upsert(
        self, name: str, merge: Callable[[DataFrame], DataFrame], dates: DataFrame, from_base: bool = False
    ) -> None:
        """Rewrite the given dates of bronze or silver with what ``merge`` makes of their stored rows.

        ``merge`` also collapses repeated rows and deals its result out by date;
        dates for which it returns nothing are emptied.
        With ``from_base`` it gets the rows that ``read_base`` keeps.
        """
        _, part, _ = LAYOUT[name]
        listed = self._listed(name, dates)
        asked = F.col(part).isin(listed)
        stored = self.read_base(name, dates) if from_base else self.rows(name).where(asked)
        if self._unwritten_import(name):
            # The other dates are only in the imported table yet, which a stopped write leaves as it is.
            others = self.rows(name).where(~F.coalesce(asked, F.lit(False)))
            self._write_whole(name, merge(stored.unionByName(others) if from_base else self.rows(name)))
        else:
            self._overwrite(name, merge(stored), listed)

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Rewrite exactly the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(name, self._dealt(name, df))

    def _overwrite(self, name: str, df: DataFrame, dates: Sequence[_dt.date] = ()) -> None:
        staging, staged = self._stage(name, df, MERGE)
        self._put_partitions(name, staged)
        if dates:
            self.clear_partitions(name, sorted(set(dates) - set(self._listed(name, staged))))
        self._delete_own(staging)

    def _put_partitions(self, name: str, staged: DataFrame) -> None:
        """Write rows that are dealt out by date already."""
        _, part, _ = LAYOUT[name]
        (
            self._sorted(name, staged)
            .write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part)
            .parquet(self.path(name))
        )

    def clear_partitions(self, name: str, dates: list[_dt.date]) -> None:
        """Leave dates without rows; an overwrite by partition keeps those that it has no rows for."""
        schema, part, _ = LAYOUT[name]
        empty = self.spark.createDataFrame([], schema).drop(part)
        for date in dates:
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{part}={date}")

    def finish_merges(self) -> None:
        """Complete merges whose staging copy is whole but whose table may not be.

        A copy left by an earlier run is marked as applied and stays in place.
        """
        staging, fs = self._fs(self.path("_staging"))
        if not fs.exists(staging):
            return
        for status in fs.listStatus(staging):
            folder, name = status.getPath().toString(), status.getPath().getName()
            whole = name.startswith(MERGE) and self._exists(f"{folder}/_SUCCESS")
            if whole and not self._exists(f"{folder}/_APPLIED"):
                table = name.removeprefix(MERGE).rsplit("-", 1)[0]
                self._put_partitions(table, self.spark.read.schema(LAYOUT[table][0]).parquet(folder))
                fs.create(self._fs(f"{folder}/_APPLIED")[0]).close()

    def replace(self, name: str, df: DataFrame, reads_self: bool = False) -> None:
        """Overwrite the whole table; an empty ``df`` leaves it empty.

        ``reads_self`` marks a ``df`` computed from this table, which is then
        written to a staging copy first.
        """
        staging = None
        if reads_self:
            staging, df = self._stage(name, df)
        self._write_whole(name, self._dealt(name, df))
        if staging:
            self._delete_own(staging)

    def _write_whole(self, name: str, df: DataFrame) -> None:
        _, part, _ = LAYOUT[name]
        writer = self._sorted(name, df).write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        _, part, _ = LAYOUT[name]
        writer = self._sorted(name, self._dealt(name, df)).write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(name))

    def append_new(self, name: str, df: DataFrame) -> None:
        """Append the rows that the table does not hold yet, so a rerun adds nothing."""
        columns = LAYOUT[name][0].fieldNames()
        # The hash skips NULLs, so it is told where they are.
        row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).alias("_row")
        held = self.read(name).select(row)
        self.append(name, df.select(*columns, row).join(held, "_row", "left_anti").drop("_row"))

    def staging_table(self, label: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Materialise an intermediate result once (cuts lineage); returns its path and a reader."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(path)
        return path, self.spark.read.parquet(path)

    def drop_staging(self, path: str) -> None:
        self._delete_own(path)

    # -- import of stored tables -------------------------------------------------------
    def import_layers(
        self,
        source_dir: str,
        layers: tuple[str, ...] = ("bronze", "silver", "gold_state", "run_log"),
        keyed: bool = True,
    ) -> "LayerStore":
        """Load stored tables of a source folder into the store.

        With ``keyed`` the bronze and silver layers hold one row per key, so
        repeated stored keys collapse to the latest row (greatest time stamp,
        ties by the other columns).  Without it they are taken as stored,
        repeats included, for jobs defined over the table exactly as it is.
        Both are read in place until a merge writes them.  The gold state table
        and the run log are copied as they are.
        """
        spark = self.spark
        tables = {}
        in_place = [(name, source_dir, keyed) for name in layers if name in IN_PLACE]
        if in_place:
            self.append("imports", spark.createDataFrame(in_place, schemas.IMPORTS))
            self._imports = None
        if "gold_state" in layers:
            tables["gold_state"] = read_table(spark, source_dir, "state_analytics")
        if "run_log" in layers:
            tables["run_log"] = read_table(spark, source_dir, "etl_runs")
        # The copies don't depend on each other, and opening the date folders takes longer than writing small layers.
        with ThreadPoolExecutor(max(len(tables), 1)) as pool:
            list(pool.map(self.replace, tables.keys(), tables.values()))
        return self
