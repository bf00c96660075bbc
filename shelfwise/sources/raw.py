"""Reading and loading the raw source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import RAW_SCHEMAS


def raw_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a raw table by logical name with its declared schema.

    The schema is given up front, so no file footer is sampled for inference
    and Catalyst can prune columns and push filters into the Parquet scan.
    """
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(location, name))


class RawTables:
    """Lazy access to the seven raw tables stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return source_scan(self.spark, name, self.location)
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_SCHEMAS}


def conform_batch(batch: DataFrame, name: str, ingested_at: datetime) -> DataFrame:
    """Shape a landed batch to the declared raw schema.

    Declared columns missing from the batch become NULL, undeclared columns are
    dropped, every column is cast to its declared type, and ``ingestion_date``
    defaults to the load time where it is NULL or missing. Rows are neither
    filtered nor reordered.
    """
    schema = RAW_SCHEMAS[name]
    present = {c.lower(): c for c in batch.columns}
    cols = []
    for field in schema.fields:
        if field.name.lower() in present:
            value = F.col(present[field.name.lower()]).cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        if field.name == "ingestion_date":
            value = F.coalesce(value, F.lit(ingested_at).cast(field.dataType))
        cols.append(value.alias(field.name))
    return batch.select(*cols)
