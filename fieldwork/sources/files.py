"""File sources and sinks used by the jobs.

All writers are Spark writers: output stays sharded across tasks unless a
caller asks for a single file of a small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = False, null_value: str | None = None) -> DataFrame:
    """CSV scan with a declared schema (or inference when none is given)."""
    reader = spark.read.option("header", str(header).lower())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_defaults(spark: SparkSession, path: str, schema: T.StructType,
                      defaults: dict) -> DataFrame:
    """Headerless CSV shards; an empty field takes its column's default."""
    df = read_csv(spark, path, schema=schema, header=False)
    return df.select([
        F.coalesce(F.col(f.name), F.lit(defaults[f.name]).cast(f.dataType)).alias(f.name)
        if f.name in defaults else F.col(f.name)
        for f in schema.fields
    ])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder (column ``value``)."""
    return spark.read.text(path)


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Lines ``word<TAB>v1<TAB>...`` (or space separated) into (word, vector)."""
    parts = F.split(F.col("value"), r"[\t ]+")
    return (spark.read.text(path)
            .where(F.length(F.trim("value")) > 0)
            .select(parts.getItem(0).alias("word"),
                    F.transform(F.slice(parts, 2, 1 << 20), lambda x: x.cast("float")).alias("vector")))


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite",
              single_file: bool = False) -> str:
    """Sharded CSV (or one file when ``single_file``, for small results only)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", str(header).lower()).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON lines, one object per row."""
    df.write.mode(mode).json(path)
    return path


def write_lines(col: Column | str, df: DataFrame, path: str, mode: str = "overwrite",
                single_file: bool = False) -> str:
    """One value per line."""
    out = df.select(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)
    return path


def write_embeddings(df: DataFrame, key: str, vector: str, path: str,
                     mode: str = "overwrite") -> str:
    """Key and vector on one tab-separated line."""
    line = F.concat_ws("\t", F.col(key).cast("string"),
                       F.array_join(F.transform(vector, lambda x: x.cast("string")), "\t"))
    df.select(line.alias("value")).write.mode(mode).text(path)
    return path


def create_table_as(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace a catalog table stored at ``path`` and scan it."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Write Parquet partitioned by ``partition_by`` replacing only the
    partitions present in ``df`` (dynamic partition overwrite). Rows are not
    shuffled by partition value, so a large partition is written by many
    tasks."""
    (df.write
       .mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def read_labelled_files(spark: SparkSession, root: str, glob: str = "*",
                        manifest: DataFrame | None = None, with_content: bool = True) -> DataFrame:
    """Files below ``root`` (one folder per class) as rows of (path, label,
    length[, content]); empty files are skipped. The label is the name of
    the file's parent folder, or, when ``manifest`` (file_name, label) is
    given, the manifest's label for the file name (files it does not list are
    left out). Spark's binaryFile source lists and reads the files in
    parallel; with ``with_content`` False only the listing is read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(root))
    cols = ["path", "length"] + (["content"] if with_content else [])
    files = files.where(F.col("length") > 0).select(*cols)
    if manifest is None:
        return files.withColumn("label", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1))
    named = files.withColumn("file_name", F.regexp_extract("path", r"([^/]+)$", 1))
    return named.join(manifest.select("file_name", "label"), "file_name").drop("file_name")
