"""Declared-schema scans of the source tables.

Every table is read with the schema of ``basketrec.schemas``, never an
inferred one. Parquet refuses a column whose stored type does not fit the
declared one, so a type drift fails the job instead of turning into NULLs.
Column pruning and filter pushdown reach the scan because all later work is
declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketrec import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table, stored as ``<root>/<name>.parquet``, with its declared schema.

    A declared column that the stored table lacks is an error; it would read as NULL otherwise.
    """
    missing = set(schemas.SOURCE_TABLES[name].names) - set(spark.read.parquet(table_path(root, name)).columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    return spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(table_path(root, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog, projected and cast to its declared schema.

    ``ansi`` casts make a value that does not fit fail the query.
    """
    schema = schemas.SOURCE_TABLES[name.split(".")[-1]]
    df = spark.table(name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table in ``num_partitions`` parallel range slices of ``partition_column``."""
    schema = schemas.SOURCE_TABLES[name]
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


FEATURE_JOB_TABLES = ["departments", "aisles", "products", "user_orders", "order_product"]


def load_source_tables(spark: SparkSession, root: str, copy_root: str,
                       names: list[str] | None = None) -> DataFrame:
    """Read the feature job's source tables whole, keep typed Parquet copies, count their rows.

    The copies are written under ``copy_root/<name>`` and the row counts come
    from the copies, so the result reflects exactly what later stages read.
    """
    names = names or FEATURE_JOB_TABLES
    counts = []
    for name in names:
        target = f"{copy_root.rstrip('/')}/{name}"
        read_table(spark, root, name).write.mode("errorifexists").parquet(target)
        copy = spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(target)
        counts.append(copy.groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), "n_rows"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
