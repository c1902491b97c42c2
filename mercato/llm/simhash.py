"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents whose 64-bit fingerprints differ in at most ``max_bits`` bits are
linked, and everything reachable over links forms one group.

Fingerprints within ``m`` bits agree on at least ``m`` of ``2 m`` blocks, so
each distinct fingerprint is dealt out once for every choice of ``m`` blocks,
and all its partners meet it in one of those buckets.  Within a bucket, the
distances of each fingerprint to fixed pivots are computed once.  By the
triangle inequality two fingerprints within ``m`` bits have pivot distances
within ``m`` of each other, so pairs with a larger difference at any pivot are
discarded, and only the survivors are compared bit by bit.  A bucket returns
links that connect its fingerprints, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercato.llm.components import connected_components
from mercato.session import checkpointed
from mercato.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i) for i in range(16)], dtype=np.uint64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space and A-Z are lower-cased.  A bit
    is set if it is set in more than half of the shingles' hashes, repeats
    included.  A text with fewer words than a shingle is one shingle.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    shingles = zip(*(parts[k:] for k in range(words))) if len(parts) >= words else [parts]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    # Sums of up to 255 rows fit a byte, which keeps the addition narrow.
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(sums * 2 > len(bits), bitorder="little").view("<i8")[0])


def _links_in_bucket(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints of one bucket which links connect, at most one per fingerprint."""
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    waiting = np.argsort(distances[:, 0], kind="stable")
    links = []
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            own = reached.pop()
            first = distances[waiting, 0]
            low = np.searchsorted(first, distances[own, 0] - max_bits)
            high = np.searchsorted(first, distances[own, 0] + max_bits, side="right")
            near = np.arange(low, high)
            near = near[np.abs(distances[waiting[near]] - distances[own]).max(axis=1, initial=0) <= max_bits]
            near = near[np.bitwise_count(prints[waiting[near]] ^ prints[own]) <= max_bits]
            found = waiting[near].tolist()
            links += [(own, x) for x in found]
            reached += found
            waiting = np.delete(waiting, near)
    return links


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in ``prints.fingerprint`` that connect every group."""
    blocks = np.array_split(np.arange(64), 2 * max_bits)
    masks = [
        int(np.array([sum(1 << int(i) for b in chosen for i in blocks[b])], dtype=np.uint64).view(np.int64)[0])
        for chosen in combinations(range(len(blocks)), max_bits)
    ]
    choices = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(masks)]
    dealt = (
        prints.select("fingerprint", F.inline(F.array(*choices)))
        .repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = bucket_starts(rows)
            rest = rows.iloc[starts[-1] :]  # the last bucket may go on in the next batch
            yield links_between(rows, starts)
        if rest is not None:
            yield links_between(rest, np.array([0, len(rest)]))

    def bucket_starts(rows: pd.DataFrame) -> np.ndarray:
        choice, shared = rows["choice"].to_numpy(), rows["shared"].to_numpy()
        return np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])])

    def links_between(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        """Links of the buckets that start at all but the last of ``starts``."""
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        sizes = np.diff(starts)
        pairs = starts[:-1][sizes == 2]  # by far the most buckets with partners
        apart = np.abs(
            np.bitwise_count(prints[pairs, None] ^ PIVOTS).astype(np.int8)
            - np.bitwise_count(prints[pairs + 1, None] ^ PIVOTS).astype(np.int8)
        ).max(axis=1, initial=0)
        pairs = pairs[apart <= max_bits]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        left, right = [pairs], [pairs + 1]
        for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if links := _links_in_bucket(prints[start : start + size], max_bits):
                found = np.array(links) + start
                left.append(found[:, 0])
                right.append(found[:, 1])
        signed = prints.view(np.int64)
        return pd.DataFrame({"a": signed[np.concatenate(left)], "b": signed[np.concatenate(right)]})

    return dealt.mapInPandas(link, "a long, b long")


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per document: id, ``row_key`` (a hash of id and text), ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Null and empty texts have fingerprint 0 and link like any
    other; null ids never name a group unless it has no other.  Repeated rows
    are repeated in the result; an empty table gives an empty one.
    """
    hashed = pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64"), "long")
    prints = checkpointed(
        docs.select(
            F.col(id_col),
            _row_key(id_col, text_col).alias("row_key"),
            hashed(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint"),
        )
    )
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    members = distinct.join(groups.toDF("fingerprint", "_group"), "fingerprint", "left").withColumn(
        "_group", F.coalesce("_group", "fingerprint")
    )
    members = checkpointed(members)
    names = members.groupBy("_group").agg(F.min("_first").alias("component_id"))
    named = members.join(names, "_group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "row_key", "fingerprint", "component_id")


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: that with the smallest id.

    Where rows share that id, one of them stays.
    """
    groups = duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    # Fingerprints name a group without an id as well as one with an id.
    chosen = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(
        F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("row_key"))).alias("first")
    )
    keys = chosen.select(F.col("first.row_key").alias("_row_key"))
    kept = docs.withColumn("_row_key", _row_key(id_col, text_col)).join(keys, "_row_key", "left_semi")
    return kept.dropDuplicates(["_row_key"]).drop("_row_key")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document its fingerprint (16 hex digits) and the smallest id of its near-duplicate group."""
    groups = duplicate_groups(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
