"""Find expired table versions that a retention job may delete.

These versions were written by earlier runs and may still have active readers, so this library only
lists them. It deletes only folders created by the current run.
"""

from posixpath import join

from pyspark.sql import SparkSession

from martwright.sources import storage
from martwright.sources.warehouse import Warehouse
from martwright.streaming.running_table import superseded_folders


def find_expired_folders(
    spark: SparkSession, location: str, kept_versions: int = 1
) -> list[str]:
    """List each table's version folders that fall outside the ``kept_versions`` retention limit.

    ``location`` is the root folder of a warehouse or a stream.
    """
    warehouse = Warehouse(spark, location)
    expired = []
    for name in warehouse.layer_names():
        layer = warehouse.layer(name)
        for table in layer.table_names():
            expired += layer.superseded_folders(table, kept_versions)
    for name in storage.list_subfolders(spark, location):
        expired += superseded_folders(
            spark, join(warehouse.location, name), kept_versions
        )
    return expired
