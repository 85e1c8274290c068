"""The change log as a history: which version of a row held at which time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideway.operators.changes import keyed_changes, latest_per_key

SECONDS_A_DAY = 86_400


def key_history(events: DataFrame) -> DataFrame:
    """Every version of every keyed row: (object, row_key, valid_from, valid_to, uuid, payload).

    Of the changes of one key and second the newest counts.  A version ends,
    exclusively, with the key's next change; ``valid_to`` is null if there is
    none.  A delete ends the version before it and is no version itself.

    Changes are put in order by key and day, and the first change of the next
    day with any is carried in from a summary.  So a task sorts at most one
    version for each second of a day, however busy a key is.
    """
    day = F.floor(F.col("source_seconds") / SECONDS_A_DAY)
    changes = keyed_changes(events)
    versions = latest_per_key(changes, ["object", "row_key", "source_seconds"], F.col("change_order"), ["uuid", "deleted", "payload"])
    days = changes.groupBy("object", "row_key", day.alias("day")).agg(F.min("source_seconds").alias("first"))
    by_day = Window.partitionBy("object", "row_key").orderBy("day")
    days = days.select("object", "row_key", "day", F.lead("first").over(by_day).alias("next_day"))
    within = Window.partitionBy("object", "row_key", "day").orderBy("source_seconds")
    ends = F.coalesce(F.lead("source_seconds").over(within), F.col("next_day"))
    return (versions.withColumn("day", day).join(days, ["object", "row_key", "day"]).withColumn("ends", ends).filter(~F.col("deleted"))
            .select("object", "row_key", F.timestamp_seconds("source_seconds").alias("valid_from"),
                    F.timestamp_seconds("ends").alias("valid_to"), "uuid", "payload"))
