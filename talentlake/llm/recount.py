"""Token counts that follow edits without encoding the text again.

A document's text is cut into short stretches at places where no tokenizer
merges across: before a space that follows a visible character. A segment tree
over the stretches holds, for every subtree, its number of characters and of
tokens. An edit finds its stretches by descending through the character sums,
encodes only those, widened until both ends are such places again, and updates
the sums on the paths to the root. The root's sum is the document's count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from talentlake.llm.batches import small
from talentlake.llm.token_ids import WordCachedTokenizer, load_tokenizer

CHARS, TOKENS = 0, 1


class TokenTree:
    """Segment tree of one text. ``sums[:, 1]`` is the root, node k has the
    children 2k and 2k + 1, and the leaves fill the second half."""

    def __init__(self, text: str, tokenizer: WordCachedTokenizer, sums: np.ndarray | None = None):
        self._tokenizer, self.encoded_chars = tokenizer, 0
        if sums is None:
            stretches = tokenizer.count_stretches(text)
            leaves = len(stretches[CHARS])
            width = 1 << max(0, leaves - 1).bit_length()
            sums = np.zeros((2, 2 * width), dtype=np.int32)
            sums[:, width:width + leaves] = stretches
            while width > 1:
                sums[:, width // 2:width] = sums[:, width:2 * width:2] + sums[:, width + 1:2 * width:2]
                width //= 2
            self.encoded_chars = len(text)
        self.text, self.sums, self._width = text, sums, sums.shape[1] // 2

    @property
    def tokens(self) -> int:
        return int(self.sums[TOKENS, 1])

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where it begins."""
        node, begin, chars = 1, 0, self.sums[CHARS]
        while node < self._width:
            node *= 2
            if position >= begin + chars[node]:
                begin += int(chars[node])
                node += 1
        return node, begin

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Put ``replacement`` in place of the characters from ``start`` to ``end``."""
        text = self.text
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        edited = text[:start] + replacement + text[end:]
        first, begin = self._leaf_at(max(0, min(start, len(text) - 1)))
        last, last_begin = self._leaf_at(max(begin, min(end, len(text) - 1)))
        stop = last_begin + int(self.sums[CHARS, last])
        grown = len(edited) - len(text)
        while begin > 0 and not _is_safe_cut(edited, begin):
            first, begin = self._leaf_at(begin - 1)
        while stop < len(text) and not _is_safe_cut(edited, stop + grown):
            last, last_begin = self._leaf_at(stop)
            stop = last_begin + int(self.sums[CHARS, last])
        region = edited[begin:stop + grown]
        leaves = self.sums[:, first:last + 1]
        leaves[:] = 0
        leaves[:, 0] = len(region), sum(self._tokenizer.count_stretches(region)[TOKENS])
        self.encoded_chars += len(region)
        low, high = first, last
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[:, low:high + 1] = self.sums[:, 2 * low:2 * high + 2:2] + self.sums[:, 2 * low + 1:2 * high + 2:2]
        self.text = edited


def _is_safe_cut(text: str, position: int) -> bool:
    return position >= len(text) or (text[position] == " " and position > 0 and not text[position - 1].isspace())


def _with_trees(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(tokenizer_path)
    for batch in small(batches):
        at = batch.schema.get_field_index("text")
        trees = [TokenTree(text or "", tokenizer) for text in batch.column(at).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([t.sums.tobytes() for t in trees], pa.binary()),
             pa.array([t.tokens for t in trees], pa.int64())], [*batch.schema.names, "token_tree", "n_tokens"])


def _edited(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(tokenizer_path)
    for batch in small(batches):
        columns = dict(zip(batch.schema.names, batch.columns))
        edited = []
        for text, sums, edits in zip(*[columns[c].to_pylist() for c in ("text", "token_tree", "edits")]):
            tree = TokenTree(text or "", tokenizer, np.frombuffer(sums, np.int32).reshape(2, -1).copy())
            for change in edits or ():
                if change is not None and change["start"] is not None:
                    start = change["start"]
                    tree.replace(start, start if change["end"] is None else change["end"], change["replacement"] or "")
            edited.append(tree)
        columns |= {"text": pa.array([t.text for t in edited], pa.string()),
                    "token_tree": pa.array([t.sums.tobytes() for t in edited], pa.binary()),
                    "n_tokens": pa.array([t.tokens for t in edited], pa.int64()),
                    "encoded_chars": pa.array([t.encoded_chars for t in edited], pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def build_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """All columns of ``docs`` with ``token_tree`` (binary) and ``n_tokens``; a
    null text counts as empty. Columns of these names are replaced."""
    docs = docs.drop("token_tree", "n_tokens")
    return docs.mapInArrow(lambda batches: _with_trees(batches, tokenizer_path), StructType([
        *docs.schema.fields, StructField("token_tree", BinaryType()), StructField("n_tokens", LongType())]))


def apply_edits(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply the column ``edits`` to texts with trees: an array of (start, end,
    replacement) in characters of the text as the edits before it left it.

    Returns the same columns with text, token_tree and n_tokens after the edits,
    and ``encoded_chars``, the characters that had to be encoded for them.
    Positions beyond the text are moved to its end. A null list, edit or
    start changes nothing; a null end inserts, a null replacement deletes.
    """
    trees = trees.drop("encoded_chars")
    return trees.mapInArrow(lambda batches: _edited(batches, tokenizer_path),
                            StructType([*trees.schema.fields, StructField("encoded_chars", LongType())]))


def build_and_edit(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``build_trees`` and then ``apply_edits``, with the count in between as ``tokens_before``.

    Both steps run in one Python worker: texts and trees are not sent back and
    forth between them, and words encoded for a tree are known to its edits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = (batch.append_column("tokens_before", batch.column("n_tokens")) for batch in _with_trees(batches, tokenizer_path))
        return _edited(trees, tokenizer_path)

    docs = docs.drop("token_tree", "n_tokens", "tokens_before", "encoded_chars")
    return docs.mapInArrow(run, StructType([
        *docs.schema.fields, StructField("token_tree", BinaryType()), StructField("n_tokens", LongType()),
        StructField("tokens_before", LongType()), StructField("encoded_chars", LongType())]))
