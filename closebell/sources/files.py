"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can write.
"""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# The stored data is mostly doubles, which Spark's default codec compresses poorly.
CODEC = "zstd"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last glob match, or None. Hadoop sorts the matches."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the ``path`` and ``text`` of each matching file using JVM-only tasks.

    Unlike Spark's file sources, this also returns a row for each empty file.
    """
    if last_glob_match(spark, pattern) is None:
        return spark.range(0).selectExpr("'' AS path", "'' AS text")
    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    pair_encoder = encoders.tuple(encoders.STRING(), encoders.STRING())
    files_rdd = spark._jsc.wholeTextFiles(
        pattern, spark.sparkContext.defaultParallelism
    )
    java_df = spark._jsparkSession.createDataset(files_rdd.rdd(), pair_encoder).toDF()
    return DataFrame(java_df, spark).toDF("path", "text")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file. The path must not already exist."""
    fs, target_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by someone else")
