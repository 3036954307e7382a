"""Plain text files of the fleet: logs line by line, status dumps whole.

Files lie below one folder per source, in folders that tell whose they are:

    probe_log/host=HOST/path=PATH/...
    auth_log/host=HOST/...
    status_files/host=HOST/port=PORT/snapshot_ts=TIME/...
    flags/host=HOST/port=PORT/flag=FLAG/...      (port= for flags of a host)

Special characters of the values are percent-encoded; times are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, folder: str, *owner: str) -> DataFrame:
    """``value`` and the ``owner`` columns of every line; only a line feed ends a line."""
    schema = ", ".join(f"{name} string" for name in ("value", *owner))
    return spark.read.schema(schema).option("lineSep", "\n").text(folder)


def _owner(path: Column, name: str) -> Column:
    text = F.regexp_extract(path, f"/{name}=([^/]*)/", 1)
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Every status dump as one row: host, port, snapshot_ts and its whole text.

    Spark's table readers pass over empty files, but an empty dump matters:
    it says that the node gave no status. So the texts are joined to the names
    of all files, which the reader lists in parallel.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{folder}/*/*")
    names = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files._jdf.inputFiles())
    every = DataFrame(spark._jsparkSession.createDataset(names, spark._jvm.org.apache.spark.sql.Encoders.STRING()).toDF(), spark).toDF("file")
    # Names come as URLs, in which a local path may begin with one slash or three.
    path = F.replace(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), F.lit(":///"), F.lit(":/"))
    texts = files.select(F.replace("path", F.lit(":///"), F.lit(":/")).alias("file"),
                         F.make_valid_utf8(F.col("content").cast("string")).alias("value"))
    return every.select(path.alias("file")).join(texts, "file", "left").select(
        _owner(F.col("file"), "host").alias("host"), _owner(F.col("file"), "port").cast("int").alias("port"),
        _owner(F.col("file"), "snapshot_ts").cast("timestamp").alias("snapshot_ts"), F.coalesce("value", F.lit("")).alias("value"))


def read_flag_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every flag file as a flag read: host, port, flag, its whole text, and as ``ts`` the time it was changed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(
        F.col("path").alias("file"), F.col("modificationTime").alias("ts"), F.decode("content", "UTF-8").alias("value"))
    # Table readers pass over empty files. They are few, so their times are asked for one by one.
    empty = [name for name, text in spark.sparkContext.wholeTextFiles(f"{folder}/*/*/*")
             .filter(lambda f: not f[1]).collect()]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    times = [(name, system.getFileStatus(path(name)).getModificationTime(), "") for name in empty]
    files = files.union(spark.createDataFrame(times, "file string, ms long, value string")
                        .select("file", F.timestamp_millis("ms"), "value"))
    return files.select(_owner(F.col("file"), "host").alias("host"), _owner(F.col("file"), "port").try_cast("int").alias("port"),
                        _owner(F.col("file"), "flag").alias("flag"), F.date_trunc("millisecond", "ts").alias("ts"), "value")


def load_raw_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All log lines and status dumps below ``base_dir`` in one table for the parsers."""
    sources = {
        "probe_log": read_log_lines(spark, f"{base_dir}/probe_log", "host", "path"),
        "auth_log": read_log_lines(spark, f"{base_dir}/auth_log", "host"),
        "status_files": read_dumps(spark, f"{base_dir}/status_files"),
    }
    columns = {"host": "string", "path": "string", "port": "int", "snapshot_ts": "timestamp", "value": "string"}
    tables = [rows.select(F.lit(name).alias("source"),
                          *[F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()])
              for name, rows in sources.items()]
    return tables[0].union(tables[1]).union(tables[2])
