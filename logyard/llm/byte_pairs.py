"""Byte-level BPE encoding and decoding of whole documents.

Every piece of the split pattern is encoded on its own. A trie over the
vocabulary (bytes mapped to Latin-1 characters) lists the tokens that start at
each position; the encoder takes the longest one that may follow the token
before it and steps back when none may. Two neighbours may stand together if
byte-pair merging would never join across their border, which is worked out
once per pair and remembered. The result equals repeated lowest-rank merging,
in time linear in the piece's length.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logyard.llm.tables import bounded_batches, quoted, read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: The pattern that cuts a text into pieces before merging, as published with the vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words and token pairs a worker remembers before it starts afresh, and the longest such words.
MEMORY, LONGEST_WORD = 250_000, 40
#: Characters of a text that are cut into words at once.
STRETCH = 100_000


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a ``.tiktoken`` file: each id's bytes."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class BytePairCodec:
    """Encoder and decoder for one vocabulary, held by each worker."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.halves = [self._halves(token) for token in tokens]
        self.trie = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            if self.halves[rank] is not None:
                self.trie.add_word(token.decode("latin-1"), rank)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ends = [self._border(rank, 1) for rank in range(len(tokens))]
        self.starts = [self._border(rank, 0) for rank in range(len(tokens))]
        self.sizes = [len(token) for token in tokens]
        self.shorter = [self._shorter(token) for token in tokens]
        self.longest_token = max(self.sizes)
        self.wide_gap = re.compile(r" (?!\S)").search
        self.next_word = re.compile(r" (?=\w)").search
        self.parts: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _halves(self, token: bytes) -> tuple[int, int] | tuple[()] | None:
        """The two tokens whose merge makes this one; () for a single byte and
        None for a token that merging never makes."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best >= self.ranks[token]:
                return None
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(self.ranks[part] for part in parts) if len(parts) == 2 else ()

    def _shorter(self, token: bytes) -> int:
        """The next shorter token that ``token`` begins with, -1 for none."""
        return next((self.ranks[token[:size]] for size in range(len(token) - 1, 0, -1)
                     if self.halves[self.ranks.get(token[:size], 0)] is not None
                     and token[:size] in self.ranks), -1)

    def _border(self, token: int, side: int) -> tuple[int, ...]:
        """The tokens that touch one end of ``token`` while it is merged, smallest first."""
        line = [token]
        while self.halves[line[-1]]:
            line.append(self.halves[line[-1]][side])
        return tuple(line[::-1])

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbours alone."""
        before, after = self.ends[left], self.starts[right]
        never = len(self.tokens)
        i = j = 0
        while True:
            across = self.ranks.get(self.tokens[before[i]] + self.tokens[after[j]], never)
            grow_left = before[i + 1] if i + 1 < len(before) else never
            grow_right = after[j + 1] if j + 1 < len(after) else never
            if across < grow_left and across <= grow_right and across < never:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        letters = piece.decode("latin-1")
        sizes, shorter, pairs = self.sizes, self.shorter, self.pairs
        size = len(piece)
        chosen: list[int] = []
        closed: set[int] = set()
        at, last, token = 0, -1, self.longest(letters[:self.longest_token])
        while True:
            while token >= 0:
                end = at + sizes[token]
                if end not in closed:
                    fits = last < 0 or pairs.get((last, token))
                    if fits is None:
                        if len(pairs) >= MEMORY:
                            pairs.clear()
                        fits = pairs[last, token] = self.may_follow(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                chosen.append(token)
                if end == size:
                    return chosen
                at, last = end, token
                token = self.longest(letters[at:at + self.longest_token])
            else:
                closed.add(at)
                token = chosen.pop()
                at -= sizes[token]
                token = shorter[token]
                last = chosen[-1] if chosen else -1

    def longest(self, letters: str) -> int:
        """The longest token that Latin-1 ``letters`` begin with."""
        size = self.trie.longest_prefix(letters)
        while (token := self.trie.get(letters[:size], -1)) < 0:
            size -= 1
        return token

    def _ids(self, text: str) -> bytes:
        found = [text] if text[:1] == " " and text[1:].isalpha() else self.split(text)
        return b"".join([self.pieces.get(piece) or self._remembered(
            self.pieces, piece, array("i", self.encode_piece(piece.encode())).tobytes()) for piece in found])

    def _remembered(self, memory: dict[str, bytes], word: str, ids: bytes) -> bytes:
        if len(word) <= LONGEST_WORD:
            if len(memory) >= MEMORY:
                memory.clear()
            memory[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The token ids of a text as consecutive 32-bit integers."""
        # A space before a letter or digit always starts a piece, so a text can be cut there.
        start, ids = 0, []
        while start < len(text):
            border = self.next_word(text, start + STRETCH)
            end = border.start() if border else len(text)
            ids.append(self._encode_stretch(text[start:end]))
            start = end
        return b"".join(ids)

    def _encode_stretch(self, text: str) -> bytes:
        if self.wide_gap(text):
            return self._ids(text)
        # Here every space starts a piece, so the ids of each word can be remembered.
        first, *parts = text.split(" ")
        known = self.parts.get
        return self._ids(first) + b"".join(
            [known(part) or self._remembered(self.parts, part, self._ids(" " + part)) for part in parts])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_codecs: dict[str, BytePairCodec] = {}


def _codec(vocabulary: Broadcast) -> BytePairCodec:
    """The worker's codec for a broadcast vocabulary, built once per process."""
    key, tokens = vocabulary.value
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(tokens)
    return _codecs[key]


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file (about a megabyte) sent once to every executor."""
    return spark.sparkContext.broadcast((path, read_ranks(path)))


def encode_texts(docs: DataFrame, vocabulary: Broadcast, decoded: bool = False) -> DataFrame:
    """``docs`` with ``text`` replaced by ``token_ids``, an integer array; if ``decoded`` is
    set, followed by a binary column ``decoded`` with the bytes that those ids stand for.

    Null counts as the empty text, which has no tokens. Other columns stay, whatever their
    names; earlier columns of the new names are replaced.
    """
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType()))]
    if decoded:
        added.append(T.StructField("decoded", T.BinaryType()))
    kept = [name for name in docs.columns if name not in ("text", *(field.name for field in added))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in bounded_batches(batches, "text"):
            ids = [codec.encode(text) if text else b"" for text in batch["text"].to_pylist()]
            offsets = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
            flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]),
                                         [None, pa.py_buffer(b"".join(ids))])
            made = [pa.ListArray.from_arrays(pa.array(offsets), flat)]
            if decoded:
                made.append(pa.array([codec.decode(np.frombuffer(x, np.int32)) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + made,
                                             names=[*batch.schema.names[:-1], *(field.name for field in added)])

    # The other columns travel under plain names, since theirs may hold dots.
    carried = docs.select(*(F.col(quoted(name)).alias(f"_{at}") for at, name in enumerate(kept)),
                          F.col("text").cast("string").alias("text"))
    schema = T.StructType(carried.schema.fields[:-1] + added)
    return carried.mapInArrow(encode, schema).toDF(*kept, *(field.name for field in added))


def decode_tokens(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes its ``token_ids``
    stand for, empty for null or no ids."""
    kept = [name for name in encoded.columns if name != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in bounded_batches(batches, "_ids"):
            ids = batch["_ids"]
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(np.asarray(ids.value_lengths().fill_null(0), np.int64))
            texts = [codec.decode(flat[start:end])
                     for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names[:-1], "decoded"])

    carried = encoded.select(*(F.col(quoted(name)).alias(f"_{at}") for at, name in enumerate(kept)),
                             F.col("token_ids").alias("_ids"))
    schema = T.StructType(carried.schema.fields[:-1] + [T.StructField("decoded", T.BinaryType())])
    return carried.mapInArrow(decode, schema).toDF(*kept, "decoded")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return per document the
    number of tokens with digests of the ids and of the decoded bytes."""
    vocabulary = broadcast_vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
