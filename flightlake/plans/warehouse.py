"""Warehouse storage: the eight layer tables over Parquet, registered in the catalog.

* staging, the facts and the marts are read through a view of their current
  snapshot. A snapshot is a catalog table that lists the stored pieces it
  consists of; a change writes new pieces, registers a new snapshot of the old
  and new ones, and switches the view to it. So readers see all of a change or
  nothing of it, and pieces that did not change are never copied.
* the facts are cut by the UTC date of their instant (``event_date``) and the
  marts by ``flight_date``, so merges and repairs rewrite only the dates they touch.
* staging has one piece per load, however many files it delivered, or one per file
  on request. A list of each piece's files tells which piece to rewrite when a file
  is loaded again.
* the dimensions are replaced by a new version folder that the table is then
  pointed at.
* the ledger is append-only; a file's success record is written after its
  rows, so readers trust only files with a success record.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake import schemas as S

# The date that cuts each table with snapshots into partitions, if any (not part of the
# logical schema unless it is one of its own columns).
PARTITION_COLUMN = {
    S.STAGING_RAW_TABLE: None,
    S.PERFORMED_TABLE: "event_date",
    S.CANCELLED_TABLE: "event_date",
    S.DELAY_MART_TABLE: "flight_date",
    S.CANCEL_MART_TABLE: "flight_date",
}
FACT_INSTANT = {S.PERFORMED_TABLE: "flight_dttm_local", S.CANCELLED_TABLE: "sched_dttm_local"}
# Folder name Spark gives the partition of NULL values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Storage column that names the piece a row was written in.
PIECE = "piece"
# Readers of a snapshot are undisturbed by this many later changes.
SNAPSHOTS_KEPT = 10


def _ddl_type(dtype) -> str:
    return dtype.simpleString()


class Warehouse:
    """Layer tables under ``root``, registered in the session catalog.

    ``prefix`` is prepended to the database names (``stg``, ``dds``, ``dm``,
    ``meta``) so that several warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # ------------------------------------------------------------- names

    def table_name(self, logical: str) -> str:
        layer, table = logical.split(".")
        return f"{self.prefix}{layer}.{table}"

    def location(self, logical: str, version: str = "v0") -> str:
        layer, table = logical.split(".")
        return f"{self.root}/{layer}/{table}/{version}"

    def storage_schema(self, logical: str):
        """A table's columns without its partition date, and the name of that date or None."""
        part = PARTITION_COLUMN.get(logical)
        return [f for f in S.LAYER_SCHEMAS[logical].fields if f.name != part], part

    # ------------------------------------------------------------- create and read

    def exists(self, logical: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(logical))

    def create_missing(self, tables=None) -> list[str]:
        """Creates each absent layer table (empty); existing tables are left alone."""
        created = []
        for logical in tables or S.LAYER_SCHEMAS:
            layer = logical.split(".")[0]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION '{self.root}/{layer}'")
            if self.exists(logical):
                continue
            if logical in PARTITION_COLUMN:
                self._publish(logical, [])
            else:
                cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in S.LAYER_SCHEMAS[logical].fields)
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.table_name(logical)} ({cols}) "
                    f"USING parquet LOCATION '{self.location(logical)}'"
                )
            created.append(logical)
        return created

    def read(self, logical: str) -> DataFrame:
        """The table's rows in its logical column order."""
        self.spark.catalog.refreshTable(self.table_name(logical))
        return self.spark.table(self.table_name(logical)).select(*S.LAYER_SCHEMAS[logical].fieldNames())

    def read_stored(self, logical: str) -> DataFrame:
        """The table's rows including its storage partition column."""
        self.spark.catalog.refreshTable(self.table_name(logical))
        return self.spark.table(self.table_name(logical))

    def is_empty(self, logical: str) -> bool:
        return self.read_stored(logical).isEmpty()

    # ------------------------------------------------------------- writes

    def _storage_frame(self, logical: str, df: DataFrame) -> DataFrame:
        fields, part = self.storage_schema(logical)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]
        if part is not None:
            cols.append(F.to_date(F.col(FACT_INSTANT.get(logical, part))).alias(part))
        return df.select(*cols)

    def append(self, logical: str, df: DataFrame) -> None:
        """Adds rows to a table without snapshots."""
        self._storage_frame(logical, df).write.insertInto(self.table_name(logical), overwrite=False)

    def replace(self, logical: str, df: DataFrame) -> None:
        """Replaces the whole table with ``df``'s rows, in one change of the catalog."""
        if logical in PARTITION_COLUMN:
            self._publish(logical, self._write_piece(logical, df))
            return
        path = self.location(logical, f"v{uuid.uuid4().hex[:12]}")
        self._storage_frame(logical, df).write.mode("errorifexists").parquet(path)
        name = self.table_name(logical)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(name)

    def partition_values(self, logical: str) -> list:
        """Dates of a fact or mart, from the catalog (no data read).

        Values are text; None stands for rows without a date.
        """
        return [value for _, value in self._partitions(logical)]

    def swap_partitions(self, logical: str, df: DataFrame, replaced: list) -> None:
        """Makes ``df`` the rows of the dates in ``replaced`` (text, None for no date) and of its own dates.

        Readers see all of these dates change at once. Other dates keep their stored pieces.
        """
        new = self._write_piece(logical, df)
        gone = {*replaced, *(value for _, value in new)}
        self._publish(logical, [p for p in self._partitions(logical) if p[1] not in gone] + new)

    # ------------------------------------------------------------- staging by file

    def replace_files(self, logical: str, df: DataFrame, files: list, apart: bool = False) -> None:
        """Makes ``df`` the rows of the delivered ``files``; other files keep theirs.

        The new rows are one piece or, with ``apart``, one piece per file, written in one job all the
        same. Pieces that hold rows of ``files`` from an earlier attempt are written anew without them.
        """
        current = self._partitions(logical)
        held = self._files(df.sparkSession, logical, current)
        again = [r[0] for r in held.where(F.col("source_file").isin(files)).select(PIECE).distinct().collect()]
        if apart:
            new = self._write_apart(logical, df, files)
        else:
            new = self._write_piece(logical, df)
            listed = df.sparkSession.createDataFrame([(f,) for f in files], "source_file string")
            self._list_files(logical, new, listed)
        others = ~F.col("source_file").isin(files)
        if not held.where(F.col(PIECE).isin(again) & others).isEmpty():
            new += self._merge_pieces(df.sparkSession, logical, held, again, others)
        self._publish(logical, [p for p in current if p[0] not in again] + new)

    def compact(self, logical: str = S.STAGING_RAW_TABLE, full: int = 1000) -> int:
        """Merges the pieces that hold fewer than ``full`` files into one; returns how many there were.

        No row changes, and readers see every row once at any time: the merged piece takes the
        place of the others in one change. A merge that breaks off has changed nothing.
        """
        current = self._partitions(logical)
        held = self._files(self.spark, logical, current)
        small = [r[0] for r in held.groupBy(PIECE).count().where(F.col("count") < full).collect()]
        if len(small) < 2:
            return 0
        merged = self._merge_pieces(self.spark, logical, held, small, F.lit(True))
        self._publish(logical, [p for p in current if p[0] not in small] + merged)
        return len(small)

    def _merge_pieces(self, spark: SparkSession, logical: str, held: DataFrame, pieces: list, kept: Column) -> list:
        """Writes the ``kept`` rows of some pieces as one new piece, each file's rows side by side."""
        rows = spark.table(self._snapshots(logical)[0]).where(F.col(PIECE).isin(pieces) & kept)
        new = self._write_piece(logical, rows.hint("rebalance", F.col("source_file")), "source_file")
        self._list_files(logical, new, held.where(F.col(PIECE).isin(pieces) & kept).select("source_file"))
        return new

    def _files(self, spark: SparkSession, logical: str, partitions: list) -> DataFrame:
        """The delivered files of each piece; a small table beside the rows."""
        pieces = [piece for piece, _ in partitions]
        if not pieces:
            return spark.createDataFrame([], f"source_file string, {PIECE} string")
        # Pieces written together share a list, which numbers them.
        paths = sorted({f"{self.location(logical, 'files')}/{PIECE}={piece.split('.')[0]}" for piece in pieces})
        reader = spark.read.schema(f"source_file string, number string, {PIECE} string")
        listed = reader.option("basePath", self.location(logical, "files")).parquet(*paths)
        return listed.select("source_file", F.concat_ws(".", PIECE, "number").alias(PIECE)).where(
            F.col(PIECE).isin(pieces)
        )

    def _list_files(self, logical: str, new: list, files: DataFrame) -> None:
        for piece, _ in new:
            files.coalesce(1).write.parquet(f"{self.location(logical, 'files')}/{PIECE}={piece}")

    def _write_apart(self, logical: str, df: DataFrame, files: list) -> list[tuple]:
        """Writes and lists each file's rows as a piece of its own, all in one job; returns their partitions."""
        group = uuid.uuid4().hex[:12]
        numbered = [(file, str(i)) for i, file in enumerate(files)]
        listed = df.sparkSession.createDataFrame(numbered, "source_file string, number string")
        name = F.concat_ws(".", F.lit(group), F.col("number"))
        rows = self._storage_frame(logical, df).join(F.broadcast(listed), "source_file").withColumn(PIECE, name)
        stored = [f.name for f in self.storage_schema(logical)[0]]
        rows.select(*stored, PIECE).hint("rebalance", F.col(PIECE)).write.partitionBy(PIECE).parquet(
            f"{self.location(logical)}/{group}"
        )
        self._list_files(logical, [(group, None)], listed)
        return [(f"{group}.{number}", None) for _, number in numbered]

    def _place(self, logical: str, piece: str) -> str:
        """The folder of a piece; pieces written together lie in one named by their common part."""
        group = f"{piece.split('.')[0]}/" if "." in piece else ""
        return f"{self.location(logical)}/{group}{PIECE}={piece}"

    # ------------------------------------------------------------- snapshots

    def _snapshots(self, logical: str) -> list[str]:
        """Catalog tables of the latest snapshots, the current one first."""
        if not self.exists(logical):
            return []
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.table_name(logical)} ('snapshots')").first()
        return found["value"].split(",")

    def _partitions(self, logical: str) -> list[tuple]:
        """(piece, date) of every partition of the current snapshot; the date is None where there is none."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self._snapshots(logical)[0]}").collect()
        specs = [[unquote(level.split("=", 1)[1]) for level in r[0].split("/")] for r in rows]
        return [(piece, date[0] if date and date[0] != NULL_PARTITION else None) for piece, *date in specs]

    def _write_piece(self, logical: str, df: DataFrame, *order: str) -> list[tuple]:
        """Writes rows as a new piece, each date in few files; returns its partitions."""
        part, piece = PARTITION_COLUMN[logical], uuid.uuid4().hex[:12]
        path = self._place(logical, piece)
        rows = self._storage_frame(logical, df)
        if part is None:
            (rows.sortWithinPartitions(*order) if order else rows).write.parquet(path)
            return [(piece, None)]
        rows.hint("rebalance", F.col(part)).write.partitionBy(part).parquet(path)
        try:
            values = df.sparkSession.read.parquet(path).select(part).distinct().collect()
        except AnalysisException:
            # Nothing was written: the new rows were empty.
            return []
        return [(piece, None if r[0] is None else str(r[0])) for r in values]

    def _publish(self, logical: str, partitions: list[tuple]) -> None:
        """Registers a snapshot of the given partitions and switches the table's view to it."""
        fields, part = self.storage_schema(logical)
        earlier = self._snapshots(logical)
        snapshot = f"{self.table_name(logical)}_{uuid.uuid4().hex[:12]}"
        stored = [f"`{f.name}` {_ddl_type(f.dataType)}" for f in fields] + [f"{PIECE} string"]
        keys = [PIECE]
        if part is not None:
            stored.append(f"{part} date")
            keys.append(part)
        self.spark.sql(
            f"CREATE TABLE {snapshot} ({', '.join(stored)}) USING parquet "
            f"PARTITIONED BY ({', '.join(keys)}) LOCATION '{self.location(logical)}'"
        )
        if partitions:
            specs = []
            for piece, value in partitions:
                date = "" if part is None else f", {part} = " + ("NULL" if value is None else f"'{value}'")
                folder = "" if part is None else f"/{part}={NULL_PARTITION if value is None else value}"
                place = f"{self._place(logical, piece)}{folder}"
                specs.append(f"PARTITION ({PIECE} = '{piece}'{date}) LOCATION '{place}'")
            self.spark.sql(f"ALTER TABLE {snapshot} ADD {' '.join(specs)}")
        kept = [snapshot, *earlier[:SNAPSHOTS_KEPT]]
        columns = ", ".join(f"`{f.name}`" for f in fields) + (f", {part}" if part else "")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table_name(logical)} TBLPROPERTIES ('snapshots' = '{','.join(kept)}') "
            f"AS SELECT {columns} FROM {snapshot}"
        )
        for old in earlier[SNAPSHOTS_KEPT:]:
            # The catalog forgets the snapshot; stored files stay.
            self.spark.sql(f"DROP TABLE IF EXISTS {old}")

    # ------------------------------------------------------------- publishing

    def publish(self, consumer_db: str, names: dict[str, str]) -> None:
        """Creates consumer views over layer tables, only where absent (no copy)."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {consumer_db} LOCATION '{self.root}/{consumer_db}'")
        for view, logical in names.items():
            cols = ", ".join(f"`{c}`" for c in S.LAYER_SCHEMAS[logical].fieldNames())
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {consumer_db}.{view} AS SELECT {cols} FROM {self.table_name(logical)}"
            )
