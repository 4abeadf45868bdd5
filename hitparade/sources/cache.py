"""A chart table shared by the dashboard pages through Spark's cache.

Both dashboards read one cached table, loaded once. Invalidation drops the
cached data and reads the files again: after ``uncacheTable`` alone, a view
over files would still use its old file listing and miss new files, so the
view is rebuilt from a fresh read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class CachedTable:
    def __init__(self, spark: SparkSession, name: str, loader: Callable[[], DataFrame]):
        self.spark = spark
        self.name = name
        self.loader = loader

    def load(self) -> DataFrame:
        """The cached table, reading and caching it on first use."""
        if not self._is_cached():
            self.loader().createOrReplaceTempView(self.name)
            self.spark.catalog.cacheTable(self.name)
        return self.spark.table(self.name)

    def invalidate(self) -> DataFrame:
        """Drop the cached data, re-read the current files and cache them again."""
        if self._is_cached():
            self.spark.catalog.uncacheTable(self.name)
        self.spark.catalog.dropTempView(self.name)
        return self.load()

    def _is_cached(self) -> bool:
        return (self.spark.catalog.tableExists(self.name)
                and self.spark.catalog.isCached(self.name))
