"""Readers and writers for the pipeline's tables.

Inputs are Parquet files named after their table inside one folder; polygon
layers carry WKB geometry and an srid column. Writers overwrite a stage's
output folder, so a rerun after a stop replaces partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreach.functions.text import normalize_column_name
from cityreach.session import keep_union_keys_apart


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder ``root``."""
    keep_union_keys_apart(spark)
    return spark.read.parquet(table_path(root, name))


def read_csv_text(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """Read a CSV with header, every column as text.

    When no separator is given, ',' is tried first and ';' is used instead when
    ',' yields fewer than two columns. Only the header line is inspected.
    """
    if sep is None:
        header = spark.read.text(path).limit(1).collect()
        line = header[0][0] if header else ""
        sep = ";" if len(line.split(",")) < 2 and len(line.split(";")) >= 2 else ","
    return spark.read.csv(path, header=True, sep=sep, inferSchema=False, multiLine=False)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns: accents stripped, lower-case, trimmed, spaces to one underscore, no dots."""
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a table or text was written to ``path`` completely; Spark marks such folders last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def _versions(spark: SparkSession, folder: str) -> list[int]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return [int(n.removeprefix("version-")) for n in names if n.startswith("version-")]


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new version below ``folder``, by one writer at a time; earlier versions stay as they are."""
    number = 1 + max(_versions(df.sparkSession, folder), default=0)
    return write_parquet(df, f"{folder}/version-{number:06d}")


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The last version below ``folder`` that was written completely; None before the first."""
    paths = (f"{folder}/version-{n:06d}" for n in sorted(_versions(spark, folder), reverse=True))
    return next((p for p in paths if is_written(spark, p)), None)


def write_csv(df: DataFrame, path: str) -> str:
    """CSV folder with a header line; nulls are empty fields, text with commas or quotes is quoted."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("escape", '"')
        .csv(path)
    )
    return path


def write_text(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").text(path)
    return path


def read_geojson_collection(spark: SparkSession, path: str, property_schema: str) -> DataFrame:
    """Features of GeoJSON FeatureCollection files: ``properties`` struct plus a ``geom`` struct.

    Each file is one JSON document; its features are exploded into rows and their
    geometries (Polygon or MultiPolygon) parsed into the package's geometry struct.
    """
    from cityreach.operators.layers import read_geojson_features

    docs = spark.read.text(path, wholetext=True)
    feats = docs.select(
        F.explode(F.from_json(F.get_json_object("value", "$.features"), "array<string>")).alias("value")
    )
    return read_geojson_features(feats, property_schema)


def read_register_csv(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """An ad register exported as CSV: every column as text, column names normalised.

    The separator is detected from the header when not given (',' or ';').
    """
    return normalize_columns(read_csv_text(spark, path, sep))
