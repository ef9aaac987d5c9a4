"""Publishing tables to, and reading the feed from, a relational database.

BI tools query the reporting tables in a relational database. These helpers
use Spark's JDBC source and sink: reads are split into parallel range scans
on a numeric or date column, and writes truncate the target and insert in
batches over a bounded number of connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.sources.feed import FEED_SCHEMA


def read_jdbc_table(spark: SparkSession, url: str, table: str, split_column: str | None = None,
                    lower: int | str | None = None, upper: int | str | None = None, partitions: int = 1,
                    properties: dict | None = None) -> DataFrame:
    """Read a table; with ``split_column`` the read is ``partitions`` parallel range scans."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column is not None:
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def read_feed_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                   partitions: int = 1, split_column: str | None = None, lower=None, upper=None) -> DataFrame:
    """Read the raw feed table with the all-text schema's column order."""
    df = read_jdbc_table(spark, url, table, split_column, lower, upper, partitions, properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 10000,
                     partitions: int | None = None, properties: dict | None = None) -> None:
    """Write a reporting table; ``partitions`` bounds concurrent connections."""
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def publish_tables(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                   partitions: int | None = None) -> None:
    """Publish each reporting table under its name."""
    for name, df in tables.items():
        write_jdbc_table(df, url, name, partitions=partitions, properties=properties)
