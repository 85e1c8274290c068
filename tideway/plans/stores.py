"""Jobs between the warehouse tables and other stores: wide-column rows,
entities, search documents, messages, training examples, table catalogs,
archives and dead-letter files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators import catalog, deadletters, entities, wide
from tideway.session import scratch_dir, use_utc
from tideway.sinks.examples import feature_kind, write_examples
from tideway.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


# ---- wide-column rows ------------------------------------------------------------------------

def wide_rows_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-column rows for file export with every cell version, ordered."""
    return wide.export_rows(_table(spark, tables_dir, "cell_rows"))


def files_to_wide_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set-cell mutations of exported rows, in chunks of 100,000 per row."""
    return wide.to_mutations(_table(spark, tables_dir, "cell_rows"))


def table_to_wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows as cells of family ``cf`` keyed by account id."""
    return wide.table_to_cells(_table(spark, tables_dir, "replica_accounts"), "account_id", "cf")


def columnar_rows_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows as typed byte cells under a composite row key (account
    id, then change type) in family ``data``."""
    rows = _table(spark, tables_dir, "replica_accounts")
    return wide.rows_to_typed_cells(rows, ["account_id", "_metadata_change_type"], "data")


# ---- entities --------------------------------------------------------------------------------

def entity_schema_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities per kind and recursive property shape."""
    return entities.schema_census(_table(spark, tables_dir, "entities"))


def delete_entities_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities left after deleting reviews whose ``stars`` is 1 or null."""
    ents = _table(spark, tables_dir, "entities")
    p = F.col("properties")
    one_star = entities.tagged(p, "stars", "integerValue").try_cast("bigint") == 1
    null_star = entities.has_tag(p, "stars", "nullValue")
    selected = (F.element_at("key.path", entities.LAST)["kind"] == "Review") & (one_star | null_star)
    left = entities.delete_selected(ents, F.coalesce(selected, F.lit(False)))
    return left.select(*entities.last_path_element(), "properties")


def flatten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track documents flattened to typed rows with defaults."""
    return entities.flatten_tracks(_table(spark, tables_dir, "entities"))


def entities_to_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON line per entity, with its key parts alongside."""
    return entities.export_lines(_table(spark, tables_dir, "entities")).drop("json_line")


def import_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities imported from JSON; every entity whose key repeats is
    quarantined (see :func:`import_entity_errors`)."""
    unique, _ = entities.quarantine_duplicates(_table(spark, tables_dir, "entities"))
    return entities.export_lines(unique).drop("json_line")


def import_entity_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, repeated = entities.quarantine_duplicates(_table(spark, tables_dir, "entities"))
    return repeated


def rows_to_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows as ``Account`` entities keyed by account id."""
    rows = _table(spark, tables_dir, "replica_accounts")
    good, _ = entities.rows_to_entities(rows, "Account", "account_id")
    keyed = good.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct("*")).alias("r"))
    once = keyed.where(F.col("_n") == 1).select("r.*")
    return once.select(
        F.col("account_id").alias("id"), "kind", "email", "display_name",
        F.unix_millis("updated_at").alias("updated_at_ms"), "unindexed",
    )


# ---- table exports ---------------------------------------------------------------------------

ACCOUNT_COLUMN_COUNT = 14


def table_to_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account row as one JSON message that keeps explicit nulls."""
    rows = _table(spark, tables_dir, "replica_accounts")
    names = rows.columns
    message = F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})
    parsed = rows.select("account_id", message.alias("message")).select(
        "account_id", "message", F.json_object_keys("message").alias("keys"))
    has_all = F.forall(F.array(*[F.lit(c) for c in names]), lambda c: F.array_contains(F.col("keys"), c))
    return parsed.select(
        "account_id",
        F.get_json_object("message", "$.email").alias("email"),
        F.get_json_object("message", "$.tier").alias("tier"),
        has_all.alias("has_all_keys"),
    )


def table_to_search_index(spark: SparkSession, tables_dir: str, index: str = "Accounts-Replica") -> DataFrame:
    """Create actions of account documents (null fields omitted)."""
    rows = _table(spark, tables_dir, "replica_accounts")
    return rows.select(
        F.col("account_id").cast("string").alias("doc_id"),
        F.lit(index.lower()).alias("index"),
        F.lit("create").alias("action"),
    )


def table_to_training_examples(spark: SparkSession, tables_dir: str, fractions: tuple[float, float, float] = (0.8, 0.1, 0.1),
                               out_dir: str | None = None) -> DataFrame:
    """Write accounts as example records under ``train/``, ``test/`` and ``val/``,
    split by a hash of the key into parts of the requested sizes; returns the
    part and the names of the features of each account."""
    rows = _table(spark, tables_dir, "replica_accounts")
    split = catalog.exact_split(rows, "account_id", dict(zip(("train", "test", "val"), fractions)))
    write_examples(split, "split", out_dir or scratch_dir(spark, "examples"))

    def present(kind: str) -> F.Column:
        names = [F.when(F.col(f.name).isNotNull(), f.name) for f in rows.schema.fields if feature_kind(f.dataType) == kind]
        return F.array_sort(F.array_compact(F.array(*names).cast("array<string>")))

    return split.select("account_id", "split", present("int").alias("int_features"), present("bytes").alias("bytes_features"))


# ---- catalogs --------------------------------------------------------------------------------

def export_table_closure(spark: SparkSession, tables_dir: str,
                         requested: tuple[str, ...] = ("t25", "carts")) -> DataFrame:
    """Requested tables plus everything they link to, transitively."""
    links = _table(spark, tables_dir, "table_links")
    return catalog.link_closure(spark, links, list(requested))


def import_order_levels(spark: SparkSession, tables_dir: str, max_depth: int = 8) -> DataFrame:
    """Restore level of each target table (parents first); tables deeper
    than ``max_depth`` levels cannot be restored."""
    tables = _table(spark, tables_dir, "target_columns").select("table_name")
    links = _table(spark, tables_dir, "table_links")
    depths = catalog.parent_depths(tables, links)
    return depths.select("table_name", F.col("depth").cast("int").alias("depth"),
                         (F.col("depth") < max_depth).alias("loadable"))


# ---- archives --------------------------------------------------------------------------------

ARCHIVE_CUTOFF = "2026-08-15 00:00:00"


def archive_stale_partitions(spark: SparkSession, tables_dir: str, cutoff: str = ARCHIVE_CUTOFF) -> DataFrame:
    """Tables and partitions not modified since the cutoff, with their folders."""
    parts = catalog.stale_partitions(_table(spark, tables_dir, "table_partitions"), cutoff)
    return parts.select("dataset", "table_name", "partition_id", "directory")


def purge_archived_partitions(spark: SparkSession, tables_dir: str, cutoff: str = ARCHIVE_CUTOFF,
                              enabled: bool = True) -> DataFrame:
    """Drop or truncate actions for what the archive exported (opt-in); a failed export leaves nothing to purge."""
    actions = catalog.purge_actions(archive_stale_partitions(spark, tables_dir, cutoff))
    return actions if enabled else actions.limit(0)


# ---- dead letters ----------------------------------------------------------------------------

RETRY_ROOT = "dlq/retry/"


def _replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _table(spark, tables_dir, "retry_records").where(F.col("file_path").startswith(RETRY_ROOT))
    return deadletters.replay(lines)


def replay_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry-file messages re-read with their retry count raised."""
    good = _replayed(spark, tables_dir).where(~F.col("severe"))
    return good.select(
        F.try_element_at(F.col("message"), F.lit("account_id")).try_cast("bigint").alias("account_id"),
        "_metadata_retry_count", "_metadata_error", "file_path",
    )


def triage_dead_letters(spark: SparkSession, tables_dir: str, max_retries: int = 3) -> DataFrame:
    """Replayed failures routed to ``retry`` or ``severe``."""
    good = _replayed(spark, tables_dir).where(~F.col("severe"))
    routed = deadletters.triage(good, max_retries)
    return routed.select(
        "file_path",
        F.try_element_at(F.col("message"), F.lit("account_id")).try_cast("bigint").alias("account_id"),
        "_metadata_retry_count", "route",
    )


# ---- relational query to warehouse -----------------------------------------------------------

def database_query_to_table(spark: SparkSession, tables_dir: str,
                            query: str = "SELECT o_orderkey, o_custkey, o_orderstatus, o_orderdate FROM orders",
                            jdbc_url: str | None = None) -> DataFrame:
    """Result of a relational query with dates and times rendered as
    warehouse text (``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss.SSSSSS``).

    With ``jdbc_url`` the query runs in that database (partitioned reads are
    the caller's options); otherwise it runs over the dataset's tables.
    """
    if jdbc_url:
        df = spark.read.jdbc(jdbc_url, f"({query}) q")
    else:
        use_utc(spark)
        for name in ("orders", "customer", "lineitem", "nation", "region", "replica_accounts"):
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        df = spark.sql(query)
    out = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if t == "date":
            out.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        elif t.startswith("timestamp"):
            out.append(F.date_format(f.name, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
