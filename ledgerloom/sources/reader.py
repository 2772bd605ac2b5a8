"""Reading landing tables.

Landing data is Parquet, one table per path ``<root>/<table>.parquet`` (a file
or a folder of part files).  Reads are lazy: Catalyst prunes columns and
pushes filters into the Parquet scan of whatever the model actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.schemas import LANDING_TABLES
from ledgerloom.sources.store import current_path


def landing_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landing table, with the declared column order and types."""
    spec = LANDING_TABLES[table]
    df = read_table(spark, root, table)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read any table stored under ``root`` as it is."""
    return spark.read.parquet(current_path(spark, landing_path(root, table)))


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read named columns of an operational table over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries instead of one cursor.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", "10000")
    if partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns)
