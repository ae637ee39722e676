"""Materialized intermediate tables that truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sparkmart.session import new_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row may hold a whole block of text, so check the row group size starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class ScratchSpace:
    """The tables of one operator run, in a new folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_dir(spark)
        self._numbers = itertools.count()
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, cleaning up its upstream shuffle files."""
        path = f"{self._folder}/{next(self._numbers)}"
        with self._releasing_shuffles():
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def store_bucketed(
        self, dfs: Iterable[DataFrame], key: str, n_buckets: int
    ) -> DataFrame:
        """Append DataFrames to one bucketed table that can be grouped by ``key`` without a shuffle.

        Bucketing metadata exists only in the catalog, so the table is registered until read back.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        table_name = f"scratch_{uuid.uuid4().hex}"
        try:
            with self._releasing_shuffles():
                for df in dfs:
                    writer = df.write.bucketBy(n_buckets, key).options(
                        **_PARQUET_OPTIONS
                    )
                    writer.saveAsTable(table_name, "parquet", "append", path=path)
            table = self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self._paths[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables stored in this scratch space. They must not be read afterwards."""
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            path.getFileSystem(hadoop_conf).delete(path, True)

    @contextmanager
    def _releasing_shuffles(self) -> Iterator[None]:
        previous_value = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
