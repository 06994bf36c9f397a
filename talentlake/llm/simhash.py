"""Near-duplicate documents by SimHash with deletion-variant signatures.

A document's fingerprint has bit i set if most of its word shingles have it set
in their hash. Fingerprints at a distance of at most d differ in at most one bit
within one of d // 2 + 1 segments. So each fingerprint is indexed under every
segment with one bit left out, in turn: 64 signatures. Fingerprints that agree
in a signature are compared in full, and those near enough are linked.

Equal fingerprints are one node of the link graph, and a signature's members
are joined by just enough links to connect what all near pairs would connect,
so a group of thousands of near copies gives thousands of links, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import small
from talentlake.llm.components import connected_components
from talentlake.llm.stored import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BITS = 64
HASHED_AT_ONCE = 1 << 16
COMPARED_AT_ONCE = 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text in lower case (A-Z only), over all runs of ``shingle_words``
    words; fewer words form one shingle, and a text without words gives 0."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    set_bits = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), HASHED_AT_ONCE):
        spans = zip(starts[at:at + HASHED_AT_ONCE], ends[at:at + HASHED_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; null texts count as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            values = np.array([fingerprint(text or "", shingle_words) for text in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {key}, fingerprint long")


def spanning_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between near ``values`` (distinct, unsigned) that connect whatever all near pairs connect."""
    left, right, open_values = [values[:0]], [values[:0]], values
    while len(open_values) > 1:
        reached, open_values = [open_values[:1]], open_values[1:]
        while reached and len(open_values):
            group = reached.pop()
            for at in range(0, len(group), COMPARED_AT_ONCE):
                some = group[at:at + COMPARED_AT_ONCE]
                near = np.bitwise_count(some[:, None] ^ open_values[None, :]) <= max_distance
                hit = near.any(axis=0)
                if hit.any():
                    left.append(some[near[:, hit].argmax(axis=0)])
                    right.append(open_values[hit])
                    reached.append(open_values[hit])
                    open_values = open_values[~hit]
    return np.concatenate(left), np.concatenate(right)


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between the distinct values of column ``fingerprint`` that
    connect exactly those at most ``max_distance`` bits apart."""
    segments = max_distance // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    kept = [((1 << high) - (1 << low)) & ~(1 << bit) for low, high in zip(bounds, bounds[1:]) for bit in range(low, high)]
    masks = F.array(*[F.lit(int(np.uint64(mask).view(np.int64))) for mask in kept])
    signatures = distinct.select("fingerprint", F.posexplode(masks).alias("bit", "mask")).select(
        F.xxhash64("bit", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("signature"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature, value = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                signature = np.concatenate([signature, batch.column(0).to_numpy()])
                value = np.concatenate([value, batch.column(1).to_numpy().view(np.uint64)])
            starts = np.flatnonzero(np.diff(signature, prepend=signature[:1] - 1)) if len(signature) else np.empty(0, np.int64)
            complete = len(signature) if batch is None else int(starts[-1]) if len(starts) else 0
            ends = np.append(starts[1:], len(signature))
            runs = [(s, e) for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()) if e <= complete]
            found = [spanning_links(value[s:e], max_distance) for s, e in runs]
            if found:
                a, b = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            signature, value = signature[complete:], value[complete:]

    ordered = signatures.repartition("signature").sortWithinPartitions("signature")
    return ordered.mapInArrow(link, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches and then None."""
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id reached
    over links between fingerprints at most ``max_distance`` bits apart.

    One row per row of ``docs``. Documents without words share fingerprint 0 and
    are linked like any others. Rows without doc_id take part; a group that
    has no id at all gets a null component_id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(near_links(firsts.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the
    smallest doc_id stays, once. Rows without doc_id are kept.

    Texts are told apart even if they share a doc_id: each stays or goes with its own group."""
    text_hash = F.xxhash64("text")
    own = docs.where("doc_id is not null").select(F.struct("doc_id", text_hash.alias("text_hash")).alias("doc_id"), "text")
    copies = near_duplicate_groups(own, shingle_words, max_distance).where("doc_id <> component_id").select(
        F.col("doc_id.doc_id").alias("copy_id"), F.col("doc_id.text_hash").alias("copy_hash")).distinct()
    kept = docs.where("doc_id is not null").join(copies, (F.col("doc_id") == F.col("copy_id")) & (text_hash == F.col("copy_hash")), "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns).unionByName(docs.where("doc_id is null"))
