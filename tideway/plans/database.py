"""Export of the order tables with everything they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideway.session import scratch_dir, use_utc
from tideway.sinks import database as db
from tideway.sources.tables import read_table

# Foreign keys between the order tables: (table, referenced table).
ORDER_LINKS = [("nation", "region"), ("customer", "nation"), ("orders", "customer"), ("lineitem", "orders")]
ORDER_TABLES = ("region", "nation", "customer", "orders", "lineitem")
# Primary key of each order table, checked on restore.  Order lines have none: their numbers repeat.
ORDER_KEYS = {"region": ["r_regionkey"], "nation": ["n_nationkey"], "customer": ["c_custkey"],
              "orders": ["o_orderkey"]}


def order_links(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(a, b, "foreign_key") for a, b in ORDER_LINKS],
                                 "table_name STRING, linked_table STRING, link_kind STRING")


def export_database(spark: SparkSession, tables_dir: str, requested: tuple[str, ...] = ("orders",),
                    out_dir: str | None = None) -> DataFrame:
    """Exports the requested tables and all tables they reference to Avro
    with manifests; returns row and column counts per exported table."""
    use_utc(spark)
    tables = {n: read_table(spark, tables_dir, n) for n in ORDER_TABLES}
    target = out_dir or scratch_dir(spark, "export")
    return db.export_database(spark, tables, target, order_links(spark), list(requested))
