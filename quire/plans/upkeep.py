"""Jobs that change stored tables: hard deletes, erasure, withdrawn nights and file compaction.

Each table changes as a whole or not at all, and jobs over several tables change them in an
order in which a run stopped halfway can be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.entities import ENTITIES, entity
from quire.functions.text import clean_email
from quire.operators.gates import curate
from quire.plans.lake import curate_stored, snapshot_table, snapshots_as_of
from quire.session import new_work_dir
from quire.sources.layers import curated_table, layer_path, raw_table, scan_curated, scan_raw
from quire.sources.tables import StoredTable, Version

TARGET_FILE_BYTES = 128 << 20


def _remove(table: StoredTable, named: DataFrame, key: str) -> None:
    """Take the rows whose key is among those named out of a table."""
    spark = named.sparkSession
    version = table.current(spark)
    table.replace(table.read(spark, version=version).join(named, key, "left_anti"), version)


# ---------------------------------------------------------------- hard deletes

def propagate_hard_deletes(spark: SparkSession, lake: str, exported: DataFrame) -> DataFrame:
    """Remove curated orders missing from a full export, and their lines; one row per removed order.

    Only ``order_id`` of the export is read. Lines go first, so a repeated run still
    finds the orders of one that was stopped. Lines of unknown orders stay.
    """
    orders, items = (scan_curated(spark, lake, name) for name in ("orders", "order_items"))
    gone = orders.join(exported.select("order_id"), "order_id", "left_anti")
    lines = items.groupBy("order_id").agg(F.count("*").alias("lines_removed"))
    receipt = gone.join(lines, "order_id", "left").select(
        "order_id", F.col("total_amount").alias("amount_removed"), F.coalesce("lines_removed", F.lit(0)).alias("lines_removed")
    )
    path = new_work_dir(spark, "hard-deletes")
    receipt.write.parquet(path)
    removed = spark.read.parquet(path)
    for name in ("order_items", "orders"):
        _remove(curated_table(lake, name), removed, "order_id")
    return removed


# ---------------------------------------------------------------- erasure

def erased_customers(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``customer_rows`` of customers whose newest version is deleted.

    If several rows share the newest time, one deleted row among them is enough.
    """
    newest = F.max(F.struct("updated_at", F.col("deleted_at").isNotNull().alias("deleted")))
    per_customer = customers.groupBy("customer_id").agg(newest.alias("newest"), F.count("*").alias("customer_rows"))
    return per_customer.filter("newest.deleted").select("customer_id", "customer_rows")


def _naming_words(log: DataFrame, emails: DataFrame) -> DataFrame:
    """``seq_no`` and ``email`` of each log line and each of the given addresses among its words."""
    words = log.select("seq_no", F.explode(F.array_distinct(F.split(F.lower("line"), " "))).alias("email"))
    return words.join(emails, "email", "left_semi")


def erasure_receipts(lake: str) -> StoredTable:
    """Which customers were erased, so that a repeated run reports nobody twice."""
    return StoredTable(layer_path(lake, "receipts", "erasure"), "customer_id string, customer_rows bigint, log_lines bigint")


def erase_customers(spark: SparkSession, lake: str, log: StoredTable, customers: DataFrame) -> DataFrame:
    """Erase deleted customers' personal data from the lake and the stored log; one receipt row each.

    ``customers`` are all extracted versions. Raw, curated and feature rows of these
    customers go; in the log their e-mail addresses become ``-``. Customers with a receipt
    from an earlier run are left out, unless the raw layer holds rows of theirs again.
    Receipts are stored last, so a stopped run is repeated for all its customers.

    Files of the tables' former versions still hold the data until the storage's retention
    rule removes them; ``StoredTable.superseded`` lists them.
    """
    receipts, raw = erasure_receipts(lake), raw_table(lake, "customers")
    settled = receipts.read(spark).join(raw.read(spark), "customer_id", "left_anti")
    erased = erased_customers(customers).join(settled, "customer_id", "left_anti")
    addresses = (
        customers.join(erased, "customer_id", "left_semi")
        .select("customer_id", clean_email("email").alias("email"))
        .filter("email != ''")
        .distinct()
    )
    version = log.current(spark)
    lines = log.read(spark, version=version)
    work = new_work_dir(spark, "erasure")
    _naming_words(lines, addresses).write.parquet(f"{work}/words")
    words = spark.read.schema("seq_no bigint, email string").parquet(f"{work}/words")
    named = words.join(addresses, "email").groupBy("customer_id").agg(F.count_distinct("seq_no").alias("log_lines"))
    erased.join(named, "customer_id", "left").na.fill(0, ["log_lines"]).write.parquet(f"{work}/receipt")
    receipt = spark.read.schema(receipts.ddl).parquet(f"{work}/receipt")
    if receipt.isEmpty():
        return receipt

    found = words.groupBy("seq_no").agg(F.collect_set("email").alias("_emails"))
    masked = F.transform(
        F.split("line", " ", -1), lambda word: F.when(F.array_contains("_emails", F.lower(word)), "-").otherwise(word)
    )
    line = F.when(F.col("_emails").isNull(), F.col("line")).otherwise(F.array_join(masked, " "))
    log.replace(lines.join(found, "seq_no", "left").withColumn("line", line).drop("_emails"), version)
    for table in (snapshot_table(lake), curated_table(lake, "customers"), raw):
        _remove(table, receipt, "customer_id")
    receipts.append(receipt)
    return receipt


# ---------------------------------------------------------------- withdrawn nights

def withdrawal_receipt(lake: str) -> StoredTable:
    """What the last withdrawal changed; its notes name the nights until all tables are done."""
    columns = "entity string, raw_removed bigint, removed bigint, added bigint, reverted bigint"
    return StoredTable(layer_path(lake, "receipts", "withdrawal"), columns)


def withdraw_nights(spark: SparkSession, lake: str, nights: Sequence[date], run_time: datetime) -> DataFrame:
    """Take extract nights out of the raw layer and whatever was built on it; what changed per entity.

    ``removed``, ``added`` and ``reverted`` count curated rows that went, came back in an
    earlier version that passes the rules, or have another version now. These counts are stored
    before any table changes. A stopped run is repeated with the same nights and then returns
    the same counts. The nights count as not landed afterwards, so mended ones can be landed.
    """
    receipt, asked = withdrawal_receipt(lake), sorted(day.isoformat() for day in nights)
    started = receipt.current(spark)
    unfinished = started.notes.get("nights")
    if unfinished is None:
        effects = [_withdrawal_effect(spark, lake, name, asked, run_time) for name in ENTITIES]
        counts = effects[0].union(effects[1]).union(effects[2]).union(effects[3])
        receipt.replace(counts.coalesce(1), started, nights=asked)
    elif unfinished != asked:
        raise ValueError(f"the withdrawal of {unfinished} was stopped and has to be repeated first")
    counts = receipt.read(spark)
    if not counts.filter("raw_removed > 0").isEmpty():
        for name in ENTITIES:
            table = raw_table(lake, name)
            version = table.current(spark)
            landed = version.notes.get("nights")
            notes = {} if landed is None else {"nights": [day for day in landed if day not in asked]}
            table.replace_parts(table.read(spark, [], version), asked, version, **notes)
            curate_stored(spark, lake, name, run_time)
        snapshots = snapshot_table(lake)
        later = sorted(day for day in map(date.fromisoformat, snapshots.sources(spark)) if day.isoformat() > asked[0])
        if later:
            snapshots.replace_parts(snapshots_as_of(lambda name: scan_raw(spark, lake, name), later, run_time), later)
    receipt.replace(counts)
    return receipt.read(spark)


def _withdrawal_effect(spark: SparkSession, lake: str, name: str, nights: list[str], run_time: datetime) -> DataFrame:
    """Counts for one entity. Only keys with rows in these nights can change, so only they are compared."""
    keys, table = list(entity(name).key), raw_table(lake, name)
    gone = table.read(spark, nights)
    touched = gone.select(keys).distinct()
    rest = table.read(spark).filter(~F.col("ingestion_date").isin([date.fromisoformat(day) for day in nights]))
    before = scan_curated(spark, lake, name).join(touched, keys, "left_semi").select(*keys, F.struct("updated_at").alias("old"))
    after = curate(rest.join(touched, keys, "left_semi"), name, run_time).select(*keys, F.struct("updated_at").alias("new"))
    changes = before.join(after, keys, "full").agg(
        F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("reverted"),
    )
    rows = gone.agg(F.count("*").alias("raw_removed"))  # one row on either side
    return rows.join(changes).select(F.lit(name).alias("entity"), "raw_removed", "removed", "added", "reverted")


# ---------------------------------------------------------------- compaction

def _partition_files(raw: DataFrame, before: date) -> DataFrame:
    """Rows, a checksum over them, data files and their bytes per ``ingestion_date`` before a date."""
    checksum = F.sum(F.xxhash64(*raw.columns).cast("decimal(20,0)"))
    files = (
        raw.filter(F.col("ingestion_date") < F.lit(before))
        .groupBy("ingestion_date", "_metadata.file_path", "_metadata.file_size")
        .agg(F.count("*").alias("rows"), checksum.alias("checksum"))
    )
    return files.groupBy("ingestion_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("checksum").alias("checksum"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact_raw(spark: SparkSession, lake: str, before: date, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge the files of raw partitions dated before ``before``; files and rows per partition.

    A partition gets one file per ``target_bytes``, and is left alone if it has no more
    than that. Merged rows are written apart and compared with the stored ones by count
    and checksum; only then do they take the old files' place. If rows are landed meanwhile,
    the merge is given up and the table stays as it is.
    """
    columns = "entity string, ingestion_date date, rows bigint, files_before bigint, files_after bigint"
    result = spark.createDataFrame([], columns)
    for name in ENTITIES:
        table, report = raw_table(lake, name), new_work_dir(spark, f"compaction-{name}")
        version = table.current(spark)
        if not version.live:
            continue
        wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes))
        _partition_files(table.read(spark, version=version), before).withColumn("wanted", wanted).write.parquet(report)
        stored = spark.read.parquet(report)
        todo = stored.filter("files > wanted")
        nights = [row.ingestion_date for row in todo.select("ingestion_date").collect()]
        if nights:
            _merge_files(table, version, todo, nights)
        after = _partition_files(table.read(spark), before).select("ingestion_date", F.col("files").alias("files_after"))
        result = result.union(
            stored.join(after, "ingestion_date").select(F.lit(name), "ingestion_date", "rows", "files", "files_after")
        )
    return result


def _merge_files(table: StoredTable, version: Version, todo: DataFrame, nights: list[date]) -> None:
    """Write the partitions of ``todo`` anew, each with as many files as ``wanted``."""
    spark, same = todo.sparkSession, ["ingestion_date", "rows", "checksum"]
    rows = table.read(spark, nights, version)
    part = F.pmod(F.xxhash64(*rows.columns), "wanted")
    merged = (
        rows.join(F.broadcast(todo.select("ingestion_date", "wanted")), "ingestion_date")  # one row per night
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "ingestion_date", part)
        .drop("wanted")
    )

    def check(written: DataFrame) -> None:
        found = _partition_files(written, date.max).select(same)
        if not todo.select(same).exceptAll(found).isEmpty():
            raise RuntimeError(f"merged files of {table.path} differ from the stored rows")

    table.replace_parts(merged, since=version, check=check)
