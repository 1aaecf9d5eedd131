"""Reading report files from a folder into numbered lines.

Files of any size are read in parts by many tasks. A line's number is its
place within its part plus the lines of all parts before, which takes one sum
per part and no sorting of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = bytes.fromhex("EFBBBF")


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every line of every file below ``folder``.

    file_name is the path below the folder. A line is the bytes before a line
    feed, unchanged and not decoded; a last line needs no line feed. Files
    without any byte have no rows. As everywhere in Spark, files and folders
    whose names begin with ``_`` or ``.`` are left out.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/") + "/"
    meta = "_metadata."
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
        F.col(meta + "file_path").alias("path"), F.col(meta + "file_block_start").alias("part"), F.col(meta + "file_size").alias("size"),
        # Rows of a part follow one another in one task, so these numbers do too.
        F.monotonically_increasing_id().alias("row"), F.col("value").cast("binary").alias("line"),
    )
    parts = lines.groupBy("path", "part").agg(
        F.min("row").alias("first"), F.count("*").alias("lines"), F.sum(F.octet_length("line") + F.lit(1).cast("long")).alias("bytes"), F.first("size").alias("size"))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    offsets = parts.select(
        "path", "part", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("offset"),
        # Spark's reader takes a byte-order mark off the first line, which leaves the file longer than its lines.
        (F.sum("bytes").over(whole) < F.col("size")).alias("marked"),
    )
    # Escapes stand for bytes of the path, but a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    name = F.substring(name, F.instr(name, F.lit(root)) + len(root), F.length(name))
    line_no = F.col("offset") + F.col("row") - F.col("first") + 1
    line = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), F.col("line"))).otherwise(F.col("line"))
    return lines.join(offsets, ["path", "part"]).select(name.alias("file_name"), line_no.cast("int").alias("line_no"), line.alias("line"))
