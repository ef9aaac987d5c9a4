"""Locating the project's tables in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.sources import feed as feed_io

FEED = "drug_price_feed"
DRUG_CLASS = "drug_class"
HISTORY = "price_history"
SNAPSHOT = "price_snapshot"
LOG = "refresh_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class TableFolder:
    """The five tables of one warehouse folder, each read with its schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def has(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def feed(self) -> DataFrame:
        return feed_io.read_feed(self.spark, self.path(FEED))

    def drug_class(self) -> DataFrame:
        return feed_io.read_drug_class_table(self.spark, self.path(DRUG_CLASS))

    def history(self) -> DataFrame:
        return feed_io.read_history(self.spark, self.path(HISTORY))

    def snapshot(self) -> DataFrame:
        return feed_io.read_snapshot(self.spark, self.path(SNAPSHOT))

    def log(self) -> DataFrame:
        return feed_io.read_log(self.spark, self.path(LOG))
