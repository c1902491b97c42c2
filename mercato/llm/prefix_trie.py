"""The trie of conversation prefixes: where conversations part, and what their shared openings would save.

Every sequence of first turns that occurs is a node, from the empty sequence at
the root.  Texts are read once and become 16-byte digests; a chain of digests
names a prefix, whoever has it.

1. :func:`prefixes` follows each conversation and lists its prefixes.
2. Spark counts the conversations of each distinct prefix and finds the smallest,
   which owns the node.
3. Conversations are dealt over shards.  A shard gives each of its prefixes a
   slot (:class:`~mercato.llm.slot_table.SlotTable`), scatters what its
   conversations own into arrays, and adds them up from the deepest turn to the
   root through an array of parent slots.
4. Spark sums the shards' totals for each prefix.

A prefix that a third of all conversations share thus lies in every shard, and
none of them holds more than its part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.slot_table import SlotTable
from mercato.session import checkpointed

ROOT = bytes(16)
#: Prefixes of about so many turns make a shard; each takes some 150 bytes there.
SHARD_ROWS = 1_000_000
#: Ids of conversations that end at a node are joined in blocks of 2**16 before they meet.
ID_BLOCK_BITS = 16

PREFIXES = "conv_id long, depth int, node binary, parent binary, size long, ends int"
TOTALS = "node binary, n_children long, n_leaves long, saved_bytes long"


def turn_digests(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Turns as ``conv_id``, ``turn``, ``content`` (a digest of role and text) and ``size`` (bytes of the text).

    ``listed`` names conversations that count even if they have no turns; each gets a row without content.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat_ws(":", F.octet_length(role).cast("string"), role, text)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.md5(content.cast("binary"))).alias("content"),
        F.octet_length(text).cast("long").alias("size"),
    )
    if listed is not None:
        missing = [F.lit(None).cast(rows.schema[n].dataType).alias(n) for n in ("turn", "content", "size")]
        rows = rows.union(listed.select(F.col("conv_id").cast("long"), *missing).distinct())
    return rows.where(F.col("conv_id").isNotNull())


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes of sorted turns; a conversation may run over several batches."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
         ("size", pa.int64()), ("ends", pa.int32())]
    )
    last = None
    for batch in batches:
        done = []
        for conv, content, size in zip(*[batch.column(n).to_pylist() for n in ("conv_id", "content", "size")]):
            if last is None or last[0] != conv:
                if last is not None:
                    done.append((*last, 1))
                last = (conv, 0, ROOT, ROOT, 0)
            if content is not None:
                done.append((*last, 0))
                last = (conv, last[1] + 1, hashlib.md5(last[2] + content).digest(), last[2], size)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*last, 1), schema)], schema=schema)


def prefixes(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation: its digest, its parent's, its depth, the size of its last turn, and
    whether the conversation ends there.  One conversation is followed in one task, a batch of turns at a time."""
    rows = turn_digests(turns, listed).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    return rows.select("conv_id", "content", "size").mapInArrow(_follow, PREFIXES)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    """A column of 16-byte digests as two unsigned numbers a row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, 2)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of one shard for every prefix in it."""
    rows = list(batches)
    if not sum(b.num_rows for b in rows):
        return
    shard = pa.Table.from_batches(rows)
    nodes = _digests(shard["node"])
    table = SlotTable(nodes)
    slot = table.find(nodes)
    parent, depth = np.zeros(table.count, dtype=np.int64), np.zeros(table.count, dtype=np.int64)
    parent[slot] = table.find(_digests(shard["parent"]))
    depth[slot] = shard["depth"].to_numpy()
    owned = shard["owned"].to_numpy()
    children, leaves, saved = (np.zeros(table.count, dtype=np.int64) for _ in range(3))
    np.add.at(children, parent[slot], owned * (depth[slot] > 0))
    np.add.at(leaves, slot, shard["leaves"].to_numpy())
    np.add.at(saved, slot, shard["saved"].to_numpy())
    by_depth = np.argsort(depth, kind="stable")
    starts = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
    for level in range(int(depth.max()), 0, -1):
        here = by_depth[starts[level] : starts[level + 1]]
        np.add.at(leaves, parent[here], leaves[here])
        np.add.at(saved, parent[here], saved[here])
    told = (children > 0) | (leaves > 0) | (saved != 0)
    names = pa.array([k.tobytes() for k in table.keys[told]], pa.binary())
    columns = [names, *[pa.array(v[told]) for v in (children, leaves, saved)]]
    yield pa.RecordBatch.from_arrays(columns, names=["node", "n_children", "n_leaves", "saved_bytes"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined id blocks of each node; blocks come sorted and are hashed as they pass."""
    node, running = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if own != node:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = own, hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])


def _ends(steps: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order."""
    block = F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = steps.where("ends = 1").groupBy("node", block).agg(ids.alias("ids"))
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(_hash_ids, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id
        the smallest conversation with this prefix; with ``depth`` it names the node
    depth, parent_conv_id
        turns of the prefix, and the smallest conversation of the prefix one turn shorter (null at the root)
    n_convs, n_children
        conversations that begin so, and different next turns among them
    n_leaves, saved_bytes
        over the node and all below it: prefixes that nothing continues, and bytes of text that needn't be
        processed again if every prefix is processed once
    ends_sha256
        SHA-256 of the comma-joined ids, ascending, of the conversations that are over here

    Turns are sorted by ``turn``, null first, and equal ones by content, so row
    order doesn't matter; a repeated row is a turn of its own.  Null roles and
    texts count as empty.  ``conv_id`` is a whole number; rows without it belong
    to no conversation and are left out.  Conversations of ``listed`` (conv_id)
    without turns are members of the root alone.  Without conversations there
    is no row.  Other columns are ignored.
    """
    steps = checkpointed(prefixes(turns, listed))
    nodes = checkpointed(
        steps.groupBy("node", "parent", "depth", "size").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("ends").alias("n_ends")
        )
    )
    none = F.lit(0).cast("long")
    owned = nodes.select(
        "conv_id", "node", "parent", "depth",
        F.lit(1).cast("long").alias("owned"),
        F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    both = steps.select("conv_id", "node", "parent", "depth", none, none, none).union(owned).toDF(*owned.columns)
    shards = -(-steps.count() // SHARD_ROWS) or 1
    totals = both.repartition(shards, "conv_id").mapInArrow(_add_up, TOTALS)
    totals = totals.groupBy("node").agg(*[F.sum(n).alias(n) for n in ("n_children", "n_leaves", "saved_bytes")])
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(owners, "parent")
        .join(totals, "node")
        .join(_ends(steps), "node", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_bytes",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
