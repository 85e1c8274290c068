"""References between replicated tables, checked before a database enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = "decimal(38,9)"


def broken_references(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows whose reference leads nowhere, with the ``cause``: the target was ``deleted`` or is ``unknown``.

    ``rows`` holds (object, row_key, reference) and ``targets`` (target,
    deleted), references and targets as text that is compared by its numeric
    value.  Null references are sound.  A reference that is no number matches
    nothing; it is reported with a null ``missing``.
    """
    known = (targets.select(F.col("target").try_cast(NUMBER).alias("number"), "deleted").filter("number is not null")
             .groupBy("number").agg(F.bool_and("deleted").alias("deleted")))
    found = rows.filter("reference is not null").withColumn("number", F.col("reference").try_cast(NUMBER)).join(known, "number", "left")
    whole = F.when(F.col("number") == F.floor("number"), F.col("number").try_cast("long"))
    return found.filter(F.coalesce("deleted", F.lit(True))).select(
        "object", "row_key", whole.alias("missing"), F.when(F.col("deleted"), "deleted").otherwise("unknown").alias("cause"))
