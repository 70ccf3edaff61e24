"""Result exports: JSON Lines and CSV folders.

Both are ordinary distributed writes (one part file per task); readers get
the same rows back with ``read_json`` / ``read_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_DECIMALS = 10


def rounded(df: DataFrame, decimals: int = JSON_DECIMALS) -> DataFrame:
    """Round every double column to ``decimals`` places (half up, like JSON export tools)."""
    return df.select(*[F.round(F.col(f.name), decimals).alias(f.name) if isinstance(f.dataType, T.DoubleType)
                       else F.col(f.name) for f in df.schema.fields])


def export_json(df: DataFrame, path: str, decimals: int = JSON_DECIMALS) -> None:
    """Write ``df`` as JSON objects, one per line; NULL fields are written as null."""
    (rounded(df, decimals).write.mode("overwrite")
     .option("ignoreNullFields", False).json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line; NULL is an empty field.

    Fields holding a comma, quote or line break are quoted, quotes doubled.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).csv(path))
