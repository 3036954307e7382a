"""Process (``ps -ef``) and socket (``netstat -tulnp``) listings of hosts.

A listing is one (host, ts). Lines are matched on parsed fields (pid, command,
local port), never on digits anywhere in the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import field, ws_fields
from fleetlens.operators.joins import small

LISTING = ["host", "ts"]
# A node's process shows its port as '-Dhttp.port=N' or '--port N', then a space or the end.
PORT_ARG = r"(?:-Dhttp\.port=|--port )(\d+)(?= |$)"


def process_rows(host_lines: DataFrame) -> DataFrame:
    """ps lines parsed: user (field 1), pid (field 2), cmd (fields 8.. joined)."""
    f = ws_fields(F.col("value"))
    cmd = F.array_join(F.filter(f, lambda x, i: i >= 7), " ")
    return (host_lines.where(F.col("source") == "ps")
            .select("host", "ts", "line_no", "value",
                    field(f, 1).alias("user"),
                    field(f, 2).try_cast("bigint").alias("pid"),
                    cmd.alias("cmd"))
            .withColumn("is_grep", F.col("cmd").startswith("grep")))


def missing_processes(procs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per listing, watched nodes of the host with no process serving their port."""
    listings = procs.select(*LISTING).distinct()
    watched = small(nodes.where(F.col("watched"))
                    .select("host", "port", "name").dropDuplicates(["host", "port"]))
    running = (procs.where(~F.col("is_grep"))
               .select(*LISTING, F.explode(F.regexp_extract_all("cmd", F.lit(PORT_ARG), 1))
                       .alias("_port"))
               .distinct())
    expected = listings.join(watched, "host").withColumn("_port", F.col("port").cast("string"))
    return (expected.join(running, [*LISTING, "_port"], "left_anti")
            .select("host", "ts", "port", "name"))


def process_counts(procs: DataFrame, keyword: str = "java") -> DataFrame:
    hit = F.col("value").contains(keyword) & ~F.col("is_grep")
    return procs.groupBy(*LISTING).agg(F.count_if(hit).alias("matches"))


def first_matches(procs: DataFrame, keyword: str = "java", n: int = 20) -> DataFrame:
    """The first ``n`` matching processes per listing, in line order."""
    hits = procs.where(F.col("value").contains(keyword) & ~F.col("is_grep"))
    w = Window.partitionBy(*LISTING).orderBy("line_no")
    return (hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("host", "ts", "line_no", "pid", "cmd", F.col("rank").cast("int")))


def listening_ports(host_lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per socket listing and watched node of the host: is the node's port listening?"""
    sock = host_lines.where(F.col("source") == "netstat")
    f = ws_fields(F.col("value"))
    local_port = F.substring_index(field(f, 4), ":", -1)
    listen = (sock.where(field(f, 6) == "LISTEN")
              .select(*LISTING, local_port.alias("_port")).distinct()
              .withColumn("_up", F.lit(True)))
    listings = sock.select(*LISTING).distinct()
    watched = small(nodes.where(F.col("watched")).select("host", "port").distinct())
    expected = listings.join(watched, "host").withColumn("_port", F.col("port").cast("string"))
    return (expected.join(listen, [*LISTING, "_port"], "left")
            .select("host", "ts", "port", F.coalesce(F.col("_up"), F.lit(False)).alias("up")))
