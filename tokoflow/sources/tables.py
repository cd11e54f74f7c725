"""The table store: layered folders of versioned tables.

Tables live at ``{root}/{layer}/{name}``. The layers are ``table``
(dimension snapshots), ``warehouse`` (the fact) and ``analytics`` (marts).
A write adds a version that replaces the table whole, so readers see the old
rows or the new ones (``tokoflow.sources.versions``). With ``fmt`` a table is
read and written in another format, one with versions of its own for example.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokoflow.sources.versions import VersionedTable

DIMENSION_LAYER = "table"
WAREHOUSE_LAYER = "warehouse"
ANALYTICS_LAYER = "analytics"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``; later writes don't affect what is read."""
    return VersionedTable(spark, path).read()


def read_table(spark: SparkSession, root: str, layer: str, name: str, fmt: str | None = None) -> DataFrame:
    """Scan a stored table."""
    path = table_path(root, layer, name)
    return spark.read.format(fmt).load(path) if fmt else read_stored(spark, path)


def write_table(df: DataFrame, root: str, layer: str, name: str, fmt: str | None = None) -> str:
    """Replace a stored table; returns its path."""
    path = table_path(root, layer, name)
    if fmt:
        df.write.format(fmt).mode("overwrite").save(path)
    else:
        VersionedTable(df.sparkSession, path).replace(df)
    return path
