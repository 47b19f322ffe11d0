"""Reader for a directory of text files that list allowed IDs."""

from __future__ import annotations

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlane.sources.filesystem import SharedPath
from sensorlane.sources.workspace import materialize, new_workspace

# Hadoop's non-data files: success markers, checksums and in-progress copies.
_MARKER = re.compile(r"_SUCCESS|\..*\.crc|.*\._COPYING_")
# Spark lists files that are named like Parquet summary metadata, but does not read them.
_SUMMARY_METADATA_FILE = re.compile(r"/_(common_)?metadata[^/=]*$")
_SCHEME_AND_HOST = re.compile(r"^[\w+.-]+:(//[^/]*)?")
_LINE_POSITION_COLUMNS = (
    "value",
    "_metadata.file_block_start as split",
    "monotonically_increasing_id() as place",
)


def read_id_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of the UTF-8 files under ``path``, including hidden ones, with its 1-based ``line_no``.

    ``file_id`` is a hash of the file's path and modification time, so a rewritten file counts as a new upload.
    Large files are split across tasks. A leading byte order mark is stripped from the first line.
    """
    visible_df = spark.read.text(path, recursiveFileLookup=True)
    name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name"
    lines_df = visible_df.selectExpr(
        "_metadata.file_path",
        name_expr,
        "_metadata.file_modification_time",
        *_LINE_POSITION_COLUMNS,
    )
    visible_paths = {
        unquote(_SCHEME_AND_HOST.sub("", uri))
        for uri in visible_df.inputFiles()
        if not _SUMMARY_METADATA_FILE.search(uri)
    }
    hidden_files = [
        (file, modified_ms)
        for file, modified_ms in SharedPath(spark, path).files()
        if _SCHEME_AND_HOST.sub("", file.uri) not in visible_paths
        and not _MARKER.fullmatch(file.name)
    ]
    if hidden_files:
        lines_df = lines_df.unionByName(_read_hidden_files(spark, hidden_files))
    lines_df = lines_df.select(
        F.xxhash64("file_path", "file_modification_time").alias("file_id"),
        "file_name",
        F.col("file_modification_time").alias("uploaded_at"),
        F.col("value").alias("line"),
        *("split", "place"),
    )
    return _with_line_numbers(materialize(lines_df, "id-lines"))


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Convert ``place``, which is consecutive within each file ``split``, to a file-level line number."""
    splits_df = lines_df.groupBy("file_id", "split").agg(
        F.count("*").alias("n_lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("file_id").orderBy("split"))
    offsets_df = splits_df.select(
        "file_id", "split", (last_line_no - F.col("last_place")).alias("shift")
    )
    numbered_df = lines_df.join(offsets_df, ["file_id", "split"]).withColumn(
        "line_no", F.expr("place + shift")
    )
    return numbered_df.drop("split", "place", "shift")


def _read_hidden_files(
    spark: SparkSession, files: list[tuple[SharedPath, int]]
) -> DataFrame:
    """Read hidden files from numbered copies, because Spark skips names that start with ``_`` or ``.``."""
    staging_dir = SharedPath(spark, new_workspace(spark, "id-files"))
    file_metadata = []
    for index, (file, modified_ms) in enumerate(files):
        file.copy(staging_dir / str(index))
        file_metadata.append(
            {
                "copy": str(index),
                "file_path": file.uri,
                "file_name": file.name,
                "ms": modified_ms,
            }
        )
    lines_df = spark.read.text(staging_dir.uri).selectExpr(
        "_metadata.file_name as copy", *_LINE_POSITION_COLUMNS
    )
    enriched_df = lines_df.join(
        spark.createDataFrame(pa.Table.from_pylist(file_metadata)), "copy"
    )
    return enriched_df.withColumn(
        "file_modification_time", F.timestamp_millis("ms")
    ).drop("copy", "ms")
