"""Readers and writers for the systems the jobs exchange data with.

Relational databases over JDBC, a message broker (Kafka), a TCP line
feed, LIBSVM training files, catalog tables and plain text. Each is a thin,
parameterised use of Spark's own data sources: connection details are
arguments, never constants, and reads are split so that executors share the
work.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# ---------------------------------------------------------------- JDBC

def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a database table, split into ``num_partitions`` ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Append ``df`` to a database table, creating it when absent; each partition writes in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


# ---------------------------------------------------------------- message log

def read_message_log(spark: SparkSession, brokers: str, topic: str, starting: str = "latest",
                     options: Mapping[str, str] | None = None) -> DataFrame:
    """Stream ``key, value, partition, offset, timestamp`` records of a topic, from ``starting`` offsets."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", starting))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def frames_from_log(records: DataFrame) -> DataFrame:
    """Message-log records in the layout of a frame table: offset, partition, receive time and payload."""
    return records.select(F.col("offset").alias("frame_offset"), F.col("partition").alias("kafka_partition"),
                          F.col("timestamp").alias("recv_ts"), F.col("value").alias("payload"))


def write_message_log(df: DataFrame, brokers: str, topic: str, checkpoint: str, key: Column | None = None):
    """Publish a stream of binary ``payload`` values (optionally keyed) to a topic."""
    out = df.select((key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
                    F.col("payload").alias("value"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


# ---------------------------------------------------------------- socket

def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP peer as a stream of ``value`` lines (no replay on failure)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


# ---------------------------------------------------------------- files

def write_text_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row."""
    df.select(line.alias("value")).write.mode("error").text(path)


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write labelled rows in LIBSVM text format (``label index:value ...``, 1-based indexes, zeros left out)."""
    arr = vector_to_array(features) if dict(df.dtypes)[features] == "vector" else F.col(features)
    pairs = F.filter(F.transform(arr, lambda v, i: F.when(v != 0, F.concat((i + 1).cast("string"), F.lit(":"),
                                                                          v.cast("string")))),
                     lambda s: s.isNotNull())
    line = F.concat_ws(" ", F.col(label).cast("string"), F.array_join(pairs, " "))
    write_text_lines(df, F.trim(line), path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM text files as ``label`` and a sparse ``features`` vector."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


# ---------------------------------------------------------------- catalog

def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None, location: str | None = None,
               fmt: str = "parquet") -> None:
    """Create a catalog table or append to it, optionally partitioned and at an explicit location."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def preview(df: DataFrame, n: int = 20) -> list:
    """Print the schema and the first ``n`` rows, and return those rows."""
    df.printSchema()
    df.show(n, truncate=False)
    return df.limit(n).collect()
