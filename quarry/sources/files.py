"""Table, delimited-file and JSON readers, and the matching writers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.session import ensure_utc

CORRUPT = "_corrupt_record"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan a named table (Parquet by default; any format Spark can load)."""
    ensure_utc(spark)
    if fmt == "parquet":
        return spark.read.parquet(table_path(base_dir, name))
    return spark.read.format(fmt).load(f"{base_dir.rstrip('/')}/{name}")


def _with_corrupt(schema: StructType) -> StructType:
    if CORRUPT in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True,
             sep: str = ",", quote: str = '"') -> DataFrame:
    """Header CSV with a fixed schema; malformed lines land in ``_corrupt_record``."""
    return (spark.read.schema(_with_corrupt(schema))
            .option("header", header).option("sep", sep).option("quote", quote)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .csv(path))


def read_json(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """JSON lines (or one array per file with ``multiline``) with corrupt-record capture."""
    return (spark.read.schema(_with_corrupt(schema)).option("multiLine", multiline)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .json(path))


def read_landed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a landed input by its extension: CSV and JSON with a fixed schema, else Parquet."""
    ensure_utc(spark)
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv"):
        return read_csv(spark, path, schema)
    if lower.endswith(".json") or lower.endswith(".jsonl"):
        return read_json(spark, path, schema)
    df = spark.read.parquet(path)
    if schema is not None:
        missing = [f for f in schema.fields if f.name not in df.columns]
        for f in missing:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df


def with_audit(df: DataFrame, source_system: str, ingestion_ts=None) -> DataFrame:
    """Add ingestion time, source file and source system columns."""
    ts = F.current_timestamp() if ingestion_ts is None else F.lit(ingestion_ts).cast("timestamp")
    try:
        source_file = F.col("_metadata.file_path")
        df.select(source_file)
    except Exception:
        source_file = F.input_file_name()
    return (df.withColumn("ingestion_timestamp", ts)
              .withColumn("source_file_name", source_file)
              .withColumn("source_system", F.lit(source_system)))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None, compact: bool = False) -> str:
    """Write a table; optionally partitioned and rebalanced into fewer, larger files."""
    out = df
    if compact:
        out = out.hint("rebalance", *(partition_by or []))
    writer = out.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Header CSV export.  Complex columns are rendered as JSON text first."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        if field.dataType.typeName() in ("array", "map", "struct"):
            cols.append(F.to_json(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    df.select(*cols).write.mode(mode).option("header", True).csv(path)
    return path


def _file_status(spark: SparkSession, path: str):
    """The file system's entry for a path of any scheme, or None if nothing is there."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(where) if system.exists(where) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system."""
    return _file_status(spark, path) is not None


def files_version(df: DataFrame) -> str:
    """A checksum of the files behind a table: their paths, sizes and modification times."""
    found = [(path, _file_status(df.sparkSession, path)) for path in sorted(df.inputFiles())]
    listed = "\n".join(f"{path} {status.getLen()} {status.getModificationTime()}" for path, status in found if status)
    return hashlib.sha256(listed.encode()).hexdigest()


def require_inputs(spark: SparkSession, paths: dict[str, str]) -> None:
    """Fail fast when an expected input is missing, on any file system."""
    missing = [name for name, path in paths.items() if _file_status(spark, path) is None]
    if missing:
        raise FileNotFoundError(f"missing inputs: {', '.join(sorted(missing))}")
