"""Passages of many words that occur more than once, found exactly.

A window is a run of consecutive words. Neighbouring windows mostly have the same
minimiser: of the short word runs inside them, the one with the smallest hash. They
travel together, as one string of words, to the bucket of their minimiser, and equal
windows always meet there. In the bucket, windows are sorted and equal neighbours
counted.

Most text is not repeated, so its strings need not travel at all: minimisers are
counted first, and only strings whose minimiser stands in another place too are sent.
Of texts that are equal as a whole, one is searched for the others' sake; all their
own windows are repeated anyway.
The bucket of a very common minimiser would not fit a task. Of its strings, equal ones
are counted where they are, and only the different ones are taken apart, each window to be
counted under its own digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import groups, in_batches, small
from talentlake.llm.stored import stored

WINDOW_WORDS = 35
MINIMISER_WORDS = 12
COMMON = 2_000  # strings of one minimiser that a task sorts together
ROWS_AT_ONCE = 100
SORTED_AT_ONCE = 50_000
HASHED_AT_ONCE = 20_000
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FACTOR = 0x9E3779B97F4A7C15
SPAN = "struct<first: int, words: int>"


class Words:
    """The words of some texts: bytes with one space after each word, and where words start."""

    def __init__(self, texts: pa.Array):
        raw = np.frombuffer(b"".join([text + b"\n" for text in texts.fill_null("").cast(pa.binary()).to_pylist()]), np.uint8)
        in_word = ~_SPACES[raw]
        after_word = np.zeros_like(in_word)
        after_word[1:] = in_word[:-1] & ~in_word[1:]
        clean = np.where(in_word, raw, np.uint8(0x20))[in_word | after_word]
        self.raw_starts = np.flatnonzero(in_word & ~np.concatenate([[False], in_word[:-1]]))
        self.starts = np.concatenate([[0], np.flatnonzero(clean == 0x20) + 1])  # of each word, then the end
        self.raw, self.clean = raw, clean.tobytes()
        self.text_ends = np.cumsum(pc.binary_length(texts.fill_null("").cast(pa.binary())).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        self.first_words = np.searchsorted(self.raw_starts, np.concatenate([[0], self.text_ends]))  # of each text, then the end

    def joined(self, first: int, words: int) -> bytes:
        """Consecutive words with one space between them."""
        return self.clean[self.starts[first]:self.starts[first + words] - 1]


def _run_hashes(words: Words, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, which depends on nothing else."""
    clean, count = np.frombuffer(words.clean, np.uint8), len(words.starts) - length
    return np.concatenate([_hashed(clean, words.starts[at:at + HASHED_AT_ONCE + length], length) for at in range(0, count, HASHED_AT_ONCE)])


def _hashed(clean: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    data, starts = clean[starts[0]:starts[-1]].astype(np.uint64) + np.uint64(1), starts - starts[0]
    inverse = pow(_FACTOR, -1, 1 << 64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _powers(_FACTOR, len(data)))])
    begin, end = starts[:-length], starts[length:]
    hashes = (sums[end] - sums[begin]) * _powers(inverse, len(data) + 1)[begin]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _powers(factor: int, count: int) -> np.ndarray:
    values = np.full(count, factor, np.uint64)
    values[:1] = 1
    return np.cumprod(values, dtype=np.uint64)


def super_windows(words: Words, window: int = WINDOW_WORDS, minimiser: int = MINIMISER_WORDS) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same minimiser in the same place: text
    number, first word, number of windows and minimiser of each."""
    n_windows = len(words.starts) - window
    if n_windows <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    hashes = _run_hashes(words, minimiser)
    least, span, inside = np.arange(len(hashes)), 1, window - minimiser + 1
    while span < inside:  # the place of the smallest hash, first one if equal, over ever longer stretches
        step = min(span, inside - span)
        left, right = least[:-step], least[step:]
        least = np.where(hashes[right] < hashes[left], right, left)
        span += step
    least = least[:n_windows]
    owner = np.repeat(np.arange(len(words.first_words) - 1), np.diff(words.first_words))
    whole = np.flatnonzero(owner[:n_windows] == owner[window - 1:window - 1 + n_windows])
    if not len(whole):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    new = np.flatnonzero(np.concatenate([[True], (np.diff(least[whole]) != 0) | (np.diff(owner[whole]) != 0)]))
    first = whole[new]
    return owner[first], first - words.first_words[owner[first]], np.diff(np.append(new, len(whole))), hashes[least[first]].view(np.int64)


def _places(docs: DataFrame, window: int, minimiser: int) -> DataFrame:
    """One row per run of windows: doc_id, text_id, ``span`` and ``minimiser``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, ROWS_AT_ONCE):
            owner, first, windows, minimisers = super_windows(Words(batch.column(2)), window, minimiser)
            spans = pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(windows + window - 1, pa.int32())], ["first", "words"])
            yield pa.RecordBatch.from_arrays([*[column.take(pa.array(owner)) for column in batch.columns[:2]], spans, pa.array(minimisers)],
                                             ["doc_id", "text_id", "span", "minimiser"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {key}, text_id binary, span {SPAN}, minimiser long")


def _travelling(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The strings of words that ``wanted`` lists for each text."""
    schema = "minimiser long, common boolean, text_id binary, first int, words binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in small(batches, ROWS_AT_ONCE):
            words = Words(batch.column(1))
            for number, (text_id, runs) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                for run in runs:
                    string = words.joined(int(words.first_words[number]) + run["first"], run["words"])
                    yield run["minimiser"], run["common"], text_id, run["first"], string

    joined = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_id") == F.col("searched")))
    return joined.select("text_id", "text", "runs").mapInArrow(in_batches(cut, schema), schema)


def _windows(string: bytes, window: int) -> Iterator[bytes]:
    starts = [0, *(np.flatnonzero(np.frombuffer(string, np.uint8) == 0x20) + 1).tolist(), len(string) + 1]
    return (string[begin:end - 1] for begin, end in zip(starts, starts[window:]))


def _equal_in_buckets(strings: DataFrame, window: int) -> DataFrame:
    """text_id and ``firsts`` of every string with windows that occur again in its bucket."""
    schema = "text_id binary, firsts array<int>"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        strings, windows = [], []
        for _, rows in groups(batches):
            for _, *place, words in rows:
                windows += [(part, len(strings), nth) for nth, part in enumerate(_windows(words, window))]
                strings.append(place)
            if len(windows) >= SORTED_AT_ONCE:
                yield from _repeated(strings, windows)
                strings, windows = [], []
        yield from _repeated(strings, windows)

    ordered = strings.select("minimiser", "text_id", "first", "words").repartition("minimiser").sortWithinPartitions("minimiser")
    return ordered.mapInArrow(in_batches(compare, schema), schema)


def _repeated(strings: list[list], windows: list[tuple[bytes, int, int]]) -> Iterator[tuple]:
    """Where windows start whose words occur twice, for each string of whole buckets."""
    windows.sort()
    found: dict[int, list[int]] = {}
    same_as_next = [a[0] == b[0] for a, b in zip(windows, windows[1:])]
    for (_, string, nth), before, after in zip(windows, [False, *same_as_next], [*same_as_next, False]):
        if before or after:
            found.setdefault(string, []).append(nth)
    for string, places in found.items():
        text_id, first = strings[string]
        yield text_id, [first + nth for nth in sorted(places)]


def _equal_of_common(strings: DataFrame, window: int) -> DataFrame:
    """The same as ``_equal_in_buckets``, for minimisers of any number of strings."""
    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in small(batches):
            for string, n in zip(*[column.to_pylist() for column in batch.columns]):
                own = hashlib.md5(string).digest()
                for nth, part in enumerate(_windows(string, window)):
                    yield own, nth, hashlib.md5(part).digest(), n

    schema = "string binary, nth int, digest binary, n long"
    different = strings.groupBy("words").agg(F.count("*").alias("n"))
    windows = stored(different.mapInArrow(in_batches(take_apart, schema), schema), "passage-windows")
    often = windows.groupBy("digest").agg(F.sum("n").alias("times")).where("times > 1").select("digest")
    found = windows.join(often, "digest").groupBy("string").agg(F.array_sort(F.collect_set("nth")).alias("nths"))  # of one string
    return strings.withColumn("string", F.unhex(F.md5("words"))).join(found, "string").select(
        "text_id", F.expr("transform(nths, nth -> nth + first)").alias("firsts"))


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, minimiser: int = MINIMISER_WORDS, common: int = COMMON) -> DataFrame:
    """``text_id`` (MD5), whether the text is ``copied`` as a whole, and ``firsts``: the words,
    counted from 0, at which a window starts that also starts somewhere else in ``docs``."""
    texts = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_id"), "text")
    different = texts.where("text_id is not null").groupBy("text_id").agg(F.min("doc_id").alias("searched_in"), F.count("*").alias("n"))
    places = stored(_places(texts, window, minimiser), "passage-places")
    counts = places.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1").select("minimiser", (F.col("n") > common).alias("common"))
    runs = (places.join(counts, "minimiser").groupBy(F.col("doc_id").alias("of"), F.col("text_id").alias("searched"))
            .agg(F.collect_set(F.struct("span.first", "span.words", "minimiser", "common")).alias("runs")))  # of one text
    wanted = runs.join(different, (F.col("searched") == F.col("text_id")) & F.col("of").eqNullSafe(F.col("searched_in"))).select("of", "searched", "runs")
    strings = stored(_travelling(texts, wanted), "passage-strings")
    found = _equal_in_buckets(strings.where("not common"), window).unionByName(_equal_of_common(strings.where("common"), window))
    copies = different.where("n > 1").select("text_id", F.lit(None).cast("array<int>").alias("firsts"))
    return found.unionByName(copies).groupBy("text_id").agg(F.flatten(F.collect_set("firsts")).alias("firsts"),  # of one text
                                                            F.bool_or(F.col("firsts").isNull()).alias("copied"))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, minimiser: int = MINIMISER_WORDS, common: int = COMMON) -> DataFrame:
    """``docs`` without the words of any window that occurs more than once, in the same
    text or another, with ``n_words`` (before) and ``n_removed``.

    All occurrences go, the first one too. What stays keeps its white space, so
    words around a gap do not run together. Words are separated by ASCII white space
    and compared as they are. Every row stays; repeated rows lose all windows they
    have. Null texts stay null and have no words. Other columns are passed on; those
    named n_words or n_removed are replaced.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, ROWS_AT_ONCE):
            words, texts, removed = Words(batch.column(0)), [], []
            raw = words.raw.tobytes()
            for number, (text, firsts, copied) in enumerate(zip(*[column.to_pylist() for column in batch.columns[:3]])):
                begin, end = words.first_words[number:number + 2].tolist()
                covered = np.zeros(end - begin + 1, np.int64)
                np.add.at(covered, np.array(firsts or [], np.int64), 1)
                np.add.at(covered, np.array(firsts or [], np.int64) + window, -1)
                gone = (np.cumsum(covered[:-1]) > 0) | bool(copied and end - begin >= window)
                removed.append(int(gone.sum()))
                if removed[-1]:
                    text_end = int(words.text_ends[number]) - 1
                    bounds = np.append(words.raw_starts[begin:end], text_end)
                    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=1, append=1))  # kept words lie between pairs of these
                    text = b"".join([raw[bounds[i]:bounds[j]] for i, j in turns.reshape(-1, 2).tolist()]).decode()
                texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(np.diff(words.first_words)), pa.array(removed, pa.int64()), batch.column(3)],
                                             ["text", "n_words", "n_removed", "rest"])

    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rest = F.struct(*[c for c in names if c != "text"])
    found = repeated_windows(docs, window, minimiser, common).withColumnRenamed("text_id", "found_id")
    rows = docs.select(F.unhex(F.md5("text")).alias("text_id"), "text", rest.alias("rest"))
    joined = rows.join(found, F.col("text_id") == F.col("found_id"), "left").select("text", "firsts", "copied", "rest")
    kept = joined.mapInArrow(remove, f"text string, n_words long, n_removed long, rest {joined.schema['rest'].dataType.simpleString()}")
    return kept.select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in names], "n_words", "n_removed")
