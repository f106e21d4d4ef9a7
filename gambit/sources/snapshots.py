"""A store of published snapshots over Parquet folders.

Parquet tables cannot be updated in place, so a job writes every table it changes to a
fresh folder and then *publishes* a snapshot by appending one row to the store's
manifest (``<root>/_published``).  A snapshot maps each table name to the folders that
hold its rows; tables a job does not change keep the folders of the previous snapshot,
and appended rows are one more folder.  Readers always take the newest manifest row, so
they never see a half-written snapshot, and the previous snapshot stays readable until
the new one is published.  Folders are never deleted or overwritten: every write goes
to a folder named after the new version and a random token.

Tables that jobs change in part are stored in sections, one folder each: all rows of a
tournament are in the sections its id hashes to.  A job that changes some tournaments reads and
rewrites only their sections, so its cost does not grow with the rest of the store.  A table that
starts as one plain folder is divided the first time a part of it is rewritten.

Each publish records the key of the batch it applied.  A job that finds its batch key
already published returns that snapshot instead of applying the batch again, so a rerun
after a stop adds nothing twice.  One writer per store is assumed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, MapType, StringType, StructField,
                               StructType)

from gambit import TOURNAMENT as T
from gambit.sources.schemas import TABLES
from gambit.sources.tables import table_path

MOST_SECTIONS = 4096
_SECTION = re.compile(r"/section=(\d+-of-(\d+))(?:/|$)")

MANIFEST_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("batch", StringType(), True),
    StructField("tables", MapType(StringType(), ArrayType(StringType())), False),
])


@dataclass
class Snapshot:
    version: int
    tables: dict[str, list[str]] = field(default_factory=dict)
    batch: str | None = None


class SnapshotStore:
    """Snapshots under ``root``; version 0 is the plain table folder ``base``.

    ``section_rows`` is the number of player and match rows that a section should hold.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, section_rows: int = 2_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.section_rows = section_rows

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_published"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return None

    def current(self) -> Snapshot:
        manifest = self._manifest()
        row = None
        if manifest is not None:
            rows = manifest.orderBy(F.col("version").desc()).limit(1).collect()
            row = rows[0] if rows else None
        if row is None:
            if self.base is None:
                return Snapshot(0, {})
            return Snapshot(0, {name: [table_path(self.base, name)] for name in TABLES}, None)
        return Snapshot(row.version, {k: list(v) for k, v in row.tables.items()}, row.batch)

    def published_batch(self, batch: str) -> Snapshot | None:
        manifest = self._manifest()
        if manifest is None:
            return None
        rows = (manifest.where(F.col("batch") == batch)
                .orderBy(F.col("version").desc()).limit(1).collect())
        if not rows:
            return None
        row = rows[0]
        return Snapshot(row.version, {k: list(v) for k, v in row.tables.items()}, row.batch)

    def read(self, name: str, snapshot: Snapshot | None = None, tournaments: DataFrame | None = None) -> DataFrame:
        """The rows of a table; with ``tournaments`` only the sections that may hold rows of these."""
        snap = snapshot or self.current()
        paths = snap.tables.get(name)
        schema = TABLES.get(name)
        if not paths:
            if schema is None:
                raise KeyError(f"snapshot {snap.version} has no table {name}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        held = paths if tournaments is None else _holding(paths, tournaments)
        return reader.parquet(*held) if held else reader.parquet(paths[0]).limit(0)

    def publish(self, batch: str | None, replace: dict[str, DataFrame] | None = None,
                append: dict[str, DataFrame] | None = None,
                update: dict[str, tuple[DataFrame | None, DataFrame]] | None = None,
                based_on: Snapshot | None = None) -> Snapshot:
        """Write the changed tables, then publish them as the next snapshot.

        ``replace`` tables get new contents; ``append`` tables get more folders.  ``update`` tables
        get new contents for some tournaments: their rows take the place of what ``read`` returns
        for these, or of the whole table if they are None.
        """
        previous = based_on or self.current()
        version = previous.version + 1
        folder = f"{self.root}/snapshots/v{version:08d}-{uuid.uuid4().hex[:12]}"
        tables = {k: list(v) for k, v in previous.tables.items()}
        for name, df in (replace or {}).items():
            path = f"{folder}/{name}.parquet"
            _typed(df, name).write.mode("errorifexists").parquet(path)
            tables[name] = [path]
        for name, df in (append or {}).items():
            path, old = f"{folder}/{name}.parquet", tables.get(name, [])
            if old and not _sections(old):
                _typed(df, name).write.mode("errorifexists").parquet(path)
                tables[name] = [*old, path]
            else:
                tables[name] = old + self._write_sections(df, name, path, _sections(old))
        for name, (tournaments, df) in (update or {}).items():
            old = tables.get(name, [])
            if tournaments is not None and tournaments.isEmpty():
                continue
            gone = old if tournaments is None else _holding(old, tournaments)
            n = 0 if tournaments is None else _sections(old)
            tables[name] = [p for p in old if p not in gone] + self._write_sections(df, name, f"{folder}/{name}.parquet", n)
        entry = self.spark.createDataFrame([(version, batch, tables)], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return Snapshot(version, tables, batch)

    @cached_property
    def _new_sections(self) -> int:
        """How many sections a table gets that has none yet."""
        snap = self.current()
        rows = sum(self.read(name, snap).count() for name in ("players", "matches"))
        return min(MOST_SECTIONS, max(1, -(-rows // self.section_rows)))

    def _write_sections(self, df: DataFrame, name: str, path: str, n: int) -> list[str]:
        """Write ``df`` under ``path`` and return the folders of the sections that have rows."""
        n = n or self._new_sections
        # Rebalancing merges small sections into a task and splits one with a huge tournament.
        (_typed(df, name).withColumn("section", _section(n)).hint("rebalance", "section").sortWithinPartitions("section", T)
         .write.mode("errorifexists").partitionBy("section").parquet(path))
        files = self.spark.read.schema("section string").parquet(path).inputFiles()
        return [f"{path}/section={label}" for label in sorted({_SECTION.search(f)[1] for f in files if _SECTION.search(f)})]


def _section(n: int) -> Column:
    return F.concat(F.pmod(F.xxhash64(F.col(T).cast("long")), F.lit(n)).cast("string"), F.lit(f"-of-{n}"))


def _sections(paths: list[str]) -> int:
    """The number of sections of a table; 0 if one of its folders may hold any tournament."""
    found = [_SECTION.search(p) for p in paths]
    return int(found[0][2]) if found and all(found) else 0


def _holding(paths: list[str], tournaments: DataFrame) -> list[str]:
    """The folders that may hold rows of the ``tournaments``."""
    n = _sections(paths)
    if not n:
        return paths
    labels = {row[0] for row in tournaments.select(_section(n)).distinct().collect()}
    return [p for p in paths if _SECTION.search(p)[1] in labels]


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema = TABLES.get(name)
    return df if schema is None else df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def batch_key(kind: str, batch: DataFrame) -> str:
    """Identify a batch by its kind and its distinct rows (order and copies ignored)."""
    digest = (batch.distinct()
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)")).alias("h"))
              .collect()[0])
    return f"{kind}:{digest.n}:{digest.h}"
