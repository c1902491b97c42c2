"""Spreading documents over shards of near-equal size through fixed virtual slots.

Rows hash into thousands of slots; only slots are assigned to shards.  The
assignment is a small versioned table, so rebalancing edits a few of its rows
instead of rehashing documents, and every earlier version stays readable.

1. :func:`slot_loads` adds up the bytes of each slot (one row per slot,
   aggregated before the shuffle).
2. :func:`rebalance` edits the current assignment until no single move makes
   the largest and smallest shard more equal.
3. :func:`place` looks up each row's shard and numbers the rows of a shard
   0, 1, ... without bringing a shard into one task: rows are numbered within
   small cells of a slot, and each cell starts where the one before it ends.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import checkpointed, new_run_dir
from mercato.sources.tables import table_path

SLOTS = 4096
CELLS_PER_SLOT = 8
MAP_SCHEMA = "slot int, shard int"


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 plus one for its end; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(key: Column, salt: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a row: a hash of its key; rows without a key spread by ``salt``."""
    return F.pmod(F.xxhash64(key, F.when(key.isNull(), salt)), F.lit(slots)).cast("int")


def slot_loads(rows: DataFrame, slot: str = "_slot", size: str = "_size") -> dict[int, int]:
    """Bytes per slot; at most one row per slot reaches the driver."""
    return {r[0]: r[1] for r in rows.groupBy(slot).agg(F.sum(size)).collect()}


def first_assignment(shards: int, slots: int = SLOTS) -> dict[int, int]:
    return {slot: slot % shards for slot in range(slots)}


def rebalance(assigned: Mapping[int, int], loads: Mapping[int, int], shards: int) -> dict[int, int]:
    """Move slots from the fullest to the emptiest shard while a move brings the two closer.

    Each step moves the slot whose load is nearest to half the gap, so few
    slots move and those that stay keep their shard.  ``shards`` may exceed
    the number in use; new shards start empty and fill up.
    """
    edited = dict(assigned)
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in sorted(edited.items()):
        if loads.get(slot, 0):
            insort(held[shard], (loads[slot], slot))
    totals = [sum(load for load, _ in own) for own in held]
    while True:
        full, empty = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[full] - totals[empty]
        at = bisect_left(held[full], (gap / 2, -1))
        near = [x for x in held[full][max(0, at - 1) : at + 1] if x[0] < gap]
        if not near:
            return edited
        load, slot = min(near, key=lambda x: (abs(x[0] - gap / 2), x))
        held[full].remove((load, slot))
        insort(held[empty], (load, slot))
        totals[full] -= load
        totals[empty] += load
        edited[slot] = empty


def store_assignment(spark: SparkSession, path: str, version: int, assigned: Mapping[int, int]) -> None:
    """Write one version of the slot-to-shard map to a folder of its own.

    Writing a version again, as a retried job does, replaces it; other versions stay as they are.
    """
    rows = sorted(assigned.items())
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/version={version}")


def read_assignment(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One stored version of the map (the newest by default), with one row per slot."""
    if version is None:
        version = spark.read.parquet(path).agg(F.max("version")).first()[0]
    stored = spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")
    if stored.groupBy("slot").count().where("count > 1").count():
        raise ValueError(f"version {version} of the map under {path} has several shards for one slot")
    return stored


def edited_assignment(
    spark: SparkSession, loads: Mapping[int, int], shards: int, map_path: str | None, version: int | None, slots: int
) -> DataFrame:
    """The stored map after an edit for these loads: version 1 of a new map, or the one after ``version``."""
    path = map_path or f"{new_run_dir(spark, 'shards')}/slot_map"
    if version is None:
        assigned, version = first_assignment(shards, slots), 0
        store_assignment(spark, path, version, assigned)
    else:
        assigned = {r["slot"]: r["shard"] for r in read_assignment(spark, path, version).collect()}
    if len(assigned) != slots:
        raise ValueError(f"version {version} of the map under {path} has {len(assigned)} slots, not {slots}")
    store_assignment(spark, path, version + 1, rebalance(assigned, loads, shards))
    return read_assignment(spark, path, version + 1)


def place(rows: DataFrame, assignment: DataFrame, shard: str, position: str) -> DataFrame:
    """Add each row's shard and its position 0, 1, ... within the shard; ``rows`` has ``_slot`` and ``_cell``.

    ``assignment`` has one row per slot, so both lookup tables are bounded
    by the number of slots and cells and are broadcast.
    """
    cells = rows.groupBy("_slot", "_cell").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_shard").orderBy("_slot", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cells.join(F.broadcast(assignment.select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard"))), "_slot")
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    own = Window.partitionBy("_slot", "_cell").orderBy("_order")
    return (
        rows.withColumn("_at", F.row_number().over(own) - 1)
        .join(F.broadcast(starts), ["_slot", "_cell"])
        .withColumns({shard: F.col("_shard"), position: (F.col("_start") + F.col("_at")).cast("long")})
        .drop("_slot", "_cell", "_order", "_at", "_start", "_shard")
    )


def shard_documents(
    docs: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    map_path: str | None = None,
    version: int | None = None,
    slots: int = SLOTS,
) -> DataFrame:
    """Per document: key, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    The map is stored under ``map_path`` (a fresh folder of the run by
    default).  Without ``version`` a new map begins there as version 0;
    otherwise that stored version is edited.  The edit for these loads
    becomes the next version.  Shard sizes then differ by less than the
    smallest slot of the fullest shard.

    Repeated rows each get a place of their own; null keys spread by text;
    null texts have size 1 and checksum 0; an empty table gives an empty
    result; other columns are left out.
    """
    spark = docs.sparkSession
    key, text = F.col(key_col), F.col(text_col)
    crc = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    rows = checkpointed(
        docs.select(
            key,
            text_size(text).alias("size"),
            crc.alias("text_crc32"),
            virtual_slot(key, text, slots).alias("_slot"),
            F.pmod(F.xxhash64(F.lit(1), key, crc), F.lit(CELLS_PER_SLOT)).cast("int").alias("_cell"),
            F.xxhash64(F.lit(2), key, crc).alias("_order"),
        )
    )
    assignment = edited_assignment(spark, slot_loads(rows, size="size"), shards, map_path, version, slots)
    return place(rows, assignment, "shard", "slot")


def with_shards(
    docs: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    map_path: str | None = None,
    version: int | None = None,
    slots: int = SLOTS,
) -> DataFrame:
    """``docs`` with their ``shard``, for writing them by shard.

    Shards are those of :func:`shard_documents`, and odd rows fare as there.
    Texts stay where they are: only the loads of slots are added up, and the
    map has one row per slot.  A column ``shard`` is replaced.
    """
    slot = virtual_slot(F.col(key_col), F.col(text_col), slots)
    loads = slot_loads(docs.select(slot.alias("_slot"), text_size(F.col(text_col)).alias("_size")))
    assignment = edited_assignment(docs.sparkSession, loads, shards, map_path, version, slots)
    shard_of = F.broadcast(assignment.select(F.struct("slot", "shard").alias("_shard_of_slot")))
    own = docs.drop("shard")
    found = own.join(shard_of, slot == F.col("_shard_of_slot.slot"))
    return found.select(*own.columns, F.col("_shard_of_slot.shard").alias("shard"))


def documents_in_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """All documents in shards 0 to 7 of near-equal bytes."""
    placed = shard_documents(spark.read.parquet(table_path(root, "documents")), shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
