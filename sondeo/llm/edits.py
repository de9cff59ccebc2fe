"""Token counts that follow edits, kept in a segment tree for each document."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterable

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sondeo.sources.tables import read_table

# How byte-level models split text before merging bytes: contractions, then
# runs of letters, digits or signs with one space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 512  # characters of a leaf at least

# A text can be cut before white space that follows something else: no
# pre-token goes across, and the next one depends on what follows only.
SEAM = re.compile(r"(?<=\S)(?=\s)")

# The pattern gives up on white space of about a million characters.  Such a
# run is one pre-token, but for its last character where something follows.
BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")

_ENCODERS: dict[str, Encoder] = {}


class Encoder:
    """Byte-level encoding by merge ranks, for texts with any amount of white space."""

    def __init__(self, name: str, ranks: dict[bytes, int]):
        self.split, self.whole = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (PATTERN, "(?s).+"))

    def encode_ordinary(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.split.encode_ordinary(text[start:run.start()]) + self.whole.encode_ordinary(text[run.start():end])
            start = end
        return ids + self.split.encode_ordinary(text[start:])


def encoding(path: str) -> Encoder:
    """Encoder of a rank file (base64 token and rank on each line)."""
    if path not in _ENCODERS:
        with open(path, "rb") as file:
            ranks = {b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        _ENCODERS[path] = Encoder(os.path.basename(path), ranks)
    return _ENCODERS[path]


class TokenTree:
    """A text in leaves of whole pre-tokens, with characters and tokens summed up a binary tree.

    ``encoded`` counts the characters encoded so far, the cost of its life.
    """

    def __init__(self, text: str, encoder: Encoder):
        self.encoder, self.encoded = encoder, 0
        self._build(self._cut(text))

    @staticmethod
    def _cut(text: str) -> list[str]:
        leaves, start = [], 0
        while (seam := SEAM.search(text, start + LEAF)) and seam.start() < len(text):
            leaves.append(text[start:seam.start()])
            start = seam.start()
        return [*leaves, text[start:]]

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.encoder.encode_ordinary(text))

    def _build(self, leaves: list[str]) -> None:
        self.leaves = leaves
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for at, leaf in enumerate(leaves, self.size):
            self.chars[at], self.tokens[at] = len(leaf), self._count(leaf)
        for at in range(self.size - 1, 0, -1):
            self._sum(at)

    def _sum(self, at: int) -> None:
        self.chars[at] = self.chars[2 * at] + self.chars[2 * at + 1]
        self.tokens[at] = self.tokens[2 * at] + self.tokens[2 * at + 1]

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        at = leaf + self.size
        self.chars[at], self.tokens[at] = len(text), self._count(text) if text else 0
        while at := at // 2:
            self._sum(at)

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts."""
        at, start = 1, 0
        while at < self.size:
            at *= 2
            if position >= start + self.chars[at]:
                start += self.chars[at]
                at += 1
        return at - self.size, start

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace characters ``start`` to ``end`` by ``new``.

        Encoded again are the leaves that the edit touches and those that hold
        the character before and the one after it, on which the seams depend.
        """
        length = self.chars[1]
        start, end = min(start, length), min(max(start, end), length)
        if not length:
            return self._set(0, new)
        first, begin = self._find(max(0, start - 1))
        last, _ = self._find(min(end, length - 1))
        joined = "".join(self.leaves[first:last + 1])
        joined = joined[:start - begin] + new + joined[end - begin:]
        parts = self._cut(joined)
        room = last - first + 1
        parts[room - 1:] = ["".join(parts[room - 1:])] if len(parts) >= room else []
        for leaf, part in enumerate(parts + [""] * (room - len(parts)), first):
            if part or self.leaves[leaf]:
                self._set(leaf, part)


def repeated_lines(text: str) -> list[tuple[int, int, str]]:
    """Edits that delete every non-blank line that stood in the text before, last one first."""
    seen, edits, start = set(), [], 0
    for line in text.splitlines(keepends=True):
        plain = line.strip()
        if plain and plain in seen:
            edits.append((start, start + len(line), ""))
        seen.add(plain)
        start += len(line)
    return edits[::-1]


def count_edited(text: str | None, edits: Iterable[tuple[int, int, str]], encoder: Encoder) -> tuple[int, int, int, str]:
    """Tokens before and after edits, characters encoded again for them, and the edited text."""
    tree = TokenTree(text or "", encoder)
    before, tree.encoded = tree.total, 0
    for start, end, new in edits:
        tree.replace(start, end, new)
    return before, tree.total, tree.encoded, tree.text


def edited_counts(text: Column, edits: Column, ranks_path: str) -> Column:
    """Column of ``(tokens, tokens_after, encoded_again, text)``.

    ``edits`` is an array of ``(start, end, text)`` applied in order, each to
    the text as the ones before it left it; null stands for none.
    """
    @F.arrow_udf("struct<tokens:long,tokens_after:long,encoded_again:long,text:string>")
    def counted(texts: pa.Array, changes: pa.Array) -> pa.Array:
        encoder = encoding(ranks_path)
        done = [count_edited(t.as_py(), [(e["start"], e["end"], e["text"] or "") for e in c.as_py() or []], encoder)
                for t, c in zip(texts, changes)]
        return pa.StructArray.from_arrays([*(pa.array([d[k] for d in done], pa.int64()) for k in range(3)),
                                           pa.array([d[3] for d in done], pa.string())],
                                          ["tokens", "tokens_after", "encoded_again", "text"])

    return counted(text, edits)


def line_edits(text: Column) -> Column:
    """Edits of :func:`repeated_lines` for a text column."""
    @F.arrow_udf("array<struct<start:int,end:int,text:string>>")
    def repeated(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))
        return pa.array([[{"start": a, "end": b, "text": t} for a, b, t in repeated_lines(x.as_py() or "")] for x in texts], kind)

    return repeated(text)


def document_token_counts(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document before and after its repeated lines are deleted."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", line_edits(F.col("text")).alias("edits"))
    return (docs.select("doc_id", F.size("edits").alias("edits"), edited_counts(F.col("text"), F.col("edits"), path).alias("counts"))
            .select("doc_id", "edits", "counts.tokens", "counts.tokens_after", "counts.encoded_again"))
