"""Typed scans of a store folder holding one ``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference, filters pushed down)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazily scanned tables of one store folder, e.g. ``Tables(spark, root).players``."""

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.paths = dict(paths or {})
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.paths.get(name) or table_path(self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(TABLES[name]).parquet(self.path(name))
        return self._frames[name]


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
