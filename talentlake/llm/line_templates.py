"""Lines that recur across documents with other content around them.

Lines are sorted into a tree of fixed depth, as log parsers do: first by their
number of words, then by their leading words, with words that hold digits read
as variable unless they are most of the line. Within a leaf, lines share a template if
they also agree in four of five parts of the remaining words; the fifth is a variable
field. Hence a line belongs to up to five templates, found by equality and without
comparing pairs, and to a sixth without variable fields, the line as it is.

A field counts as variable only if it takes at least five values across documents. Two
sentences that differ in one word are two sentences, not a template.

A template counts as recurring if two documents that hold it clearly differ as a
whole, however many lines recur along with it and however many copies there are
of each document. If all of them have about half of their wording in common, it
must stand next to different lines in at least half of the distinct texts. Other
lines of copied documents are left to near-duplicate removal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import small
from talentlake.llm.perfect_hash import mixed
from talentlake.llm.simhash import fingerprint
from talentlake.llm.stored import stored

MIN_WORDS = 3
LEADING_WORDS = 2
PARTS = 5
MIN_VARIANTS = 5  # lines that a template with variable fields must stand for
SEED = 42
CLEARLY_DIFFERENT = 20  # of 64 fingerprint bits; unrelated texts differ in about 32, edited copies in fewer than 20
_DIGIT = re.compile(r"\d")


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), SEED)


def _signed(hashes: list[int]) -> pa.Array:
    """Unsigned 64-bit hashes as the longs that Spark holds."""
    return pa.array(hashes, pa.uint64()).view(pa.int64())


def templates_of(line: str, min_words: int, leading_words: int) -> list[int] | None:
    """Hashes of the line's place in the tree and of the parts of its remaining
    words; one part only if there are fewer remaining words than parts. None for
    lines under ``min_words``."""
    words = line.split()
    if len(words) < min_words:
        return None
    if _DIGIT.search(line):
        general = ["<*>" if _DIGIT.search(word) else word for word in words]
        words = general if 2 * general.count("<*>") <= len(words) else words
    leaf, rest = " ".join(words[:leading_words]), words[leading_words:]
    cuts = [len(rest) * i // PARTS for i in range(PARTS + 1)] if len(rest) >= PARTS else [0, len(rest)]
    return [_hash(f"{len(words)} {leaf}"), *[_hash(" ".join(rest[i:j])) for i, j in zip(cuts, cuts[1:])]]


def _signatures(parts: list[int]) -> list[int]:
    """One value per template: the leaf with all parts but one, in turn."""
    leaf, *rest = parts
    if len(rest) == 1:
        return [(leaf * 31 + rest[0]) & 0xFFFFFFFFFFFFFFFF]
    terms = [part * (2 * i + 3) for i, part in enumerate(rest)]
    total = leaf * 31 + sum(terms)
    return [(total - term + i) & 0xFFFFFFFFFFFFFFFF for i, term in enumerate(terms)]


def line_table(docs: DataFrame, min_words: int = MIN_WORDS, leading_words: int = LEADING_WORDS) -> DataFrame:
    """One row per line of at least ``min_words`` words: ``doc_id``, ``line`` (its
    hash), ``templates`` (array), hashes of the lines ``before`` and ``after`` it, and
    the ``fingerprint`` of the whole text.

    At the edge of a document the fingerprint stands in for the missing neighbour;
    a document of one line has nothing around it and gets 0 on both sides."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            owner, line_hash, templates, counts, before, after, prints = [], [], [], [], [], [], []
            for number, text in enumerate(batch.column(1).to_pylist()):
                lines = (text or "").split("\n")
                hashes = [_hash(line) for line in lines]
                own = fingerprint(text or "")
                edge = own if len(lines) > 1 else 0
                around = [edge, *hashes, edge]
                for at, line in enumerate(lines):
                    parts = templates_of(line, min_words, leading_words)
                    if parts is not None:
                        found = [*_signatures(parts), hashes[at]]
                        templates += found
                        counts.append(len(found))
                        owner.append(number)
                        line_hash.append(hashes[at])
                        before.append(around[at])
                        after.append(around[at + 2])
                        prints.append(own)
            values = mixed(np.array(templates, dtype=np.uint64), 0).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), _signed(line_hash),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), _signed(before), _signed(after),
                 _signed(prints)], ["doc_id", "line", "templates", "before", "after", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").where("doc_id is not null")
            .mapInArrow(parse, f"doc_id {key}, line long, templates array<long>, before long, after long, fingerprint long"))


def recurring_lines(docs: DataFrame, min_words: int = MIN_WORDS, leading_words: int = LEADING_WORDS) -> DataFrame:
    """``doc_id`` and ``line`` (its hash) of every line whose template stands in an
    earlier document (smaller doc_id) and recurs across documents with other content around it."""
    lines = stored(line_table(docs, min_words, leading_words), "lines")
    each = lines.select("doc_id", "line", "before", "after", "fingerprint", F.explode("templates").alias("template"))
    shared = each.groupBy("template").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                          F.min("fingerprint").alias("first_print"), F.max("fingerprint").alias("last_print"))
    shared = shared.where("first_id < last_id and first_print < last_print").select("template", "first_id", "first_print")
    hits = stored(each.join(shared, "template"), "shared-lines")
    spread = hits.groupBy("template").agg(F.max(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first_print")))).alias("distance"),
                                          *[F.count_distinct(c).alias(c) for c in ("line", "fingerprint", "before", "after")])
    several = " and ".join(f"{side} > 1 and 2 * {side} >= fingerprint" for side in ("before", "after"))
    spread = spread.where(f"line = 1 or line >= {MIN_VARIANTS}")
    boilerplate = spread.where(f"distance >= {CLEARLY_DIFFERENT} or {several}").select("template")
    return hits.where("doc_id > first_id").join(boilerplate, "template").select("doc_id", "line").distinct()


def drop_recurring_lines(docs: DataFrame, min_words: int = MIN_WORDS, leading_words: int = LEADING_WORDS) -> DataFrame:
    """``docs`` with recurring lines taken out of all documents but the first that
    holds their template, and ``lines_dropped``.

    Every row stays, even if no line of its text is left. Null and empty texts and
    rows without doc_id stay as they are, and so do lines under ``min_words``
    words. Other columns are passed on; one named lines_dropped is replaced.
    """
    drops = (recurring_lines(docs, min_words, leading_words).groupBy("doc_id")
             .agg(F.collect_set("line").alias("_drop")))  # at most one hash per line of a document
    joined = docs.drop("lines_dropped").join(drops, "doc_id", "left")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line: ~F.array_contains("_drop", F.xxhash64(line)))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("_drop").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    return joined.select(*[text.alias("text") if c == "text" else c for c in docs.columns if c != "lines_dropped"],
                         dropped.alias("lines_dropped"))
