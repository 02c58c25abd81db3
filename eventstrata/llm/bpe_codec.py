"""Exact byte-pair encoding in linear time by backtracking, and decoding from an offset table.

An Aho-Corasick automaton finds the longest token that starts at each byte. The encoder takes the longest
token that may follow the one before it; if none may, it takes back the last token and tries a shorter one.
Whether two tokens may stand side by side is read from a pair-compatibility table: they may when merging
their bytes in order of rank never joins anything across their border. A sequence in which all neighbours
are compatible is the one that merging gives.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.byte_vocabulary import ByteVocabulary, UnitCache, default_tokenizer_dir, pieces, spaced_units
from eventstrata.llm.rows import read_documents, text_of

#: Texts turned into Python strings, and ids decoded, at a time.
TEXTS_AT_A_TIME = 256
IDS_AT_A_TIME = 1 << 18


class PairTable(dict):
    """Whether token ``b`` may follow token ``a``, worked out when first asked for.

    Undoes the two tokens' merges from the last to the first. Of the symbols then at the border, a pair that
    could merge before either is used up by its own token shows that the tokens would not have come about.
    """

    LIMIT = 250_000

    def __init__(self, vocabulary: ByteVocabulary):
        super().__init__()
        ids = {token: i for i, token in vocabulary.tokens.items()}
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)}
        self.halves = {ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in reversed([*enumerate(vocabulary.merges)])}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[pair] = self.compatible(*pair)
        return value

    def compatible(self, a: int, b: int) -> bool:
        byte = (-1, -1, -1)
        a_until = b_until = inf
        while True:
            rank = self.ranks.get((a, b), inf)
            if rank < a_until and rank <= b_until and rank != inf:
                return False
            (a_rank, _, a_right), (b_rank, b_left, _) = self.halves.get(a, byte), self.halves.get(b, byte)
            if a_rank == b_rank == -1:
                return True
            if a_rank > b_rank:
                a_until, a = a_rank, a_right
            else:  # of equal merges, the right one came last
                b_until, b = b_rank, b_left


class TokenTable:
    """The bytes of all tokens in one run, with the offset at which each token begins."""

    def __init__(self, vocabulary: ByteVocabulary):
        everything = vocabulary.tokens | {i: text.encode() for text, i in vocabulary.special.items()}
        ordered = [everything.get(i, b"") for i in range(max(everything, default=-1) + 1)]
        self.offsets = np.cumsum([0, *map(len, ordered)])
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens, gathered from the table of all tokens by their offsets."""
        out = []
        for first in range(0, len(ids), IDS_AT_A_TIME):
            some = ids[first : first + IDS_AT_A_TIME]
            lengths = self.offsets[some + 1] - self.offsets[some]
            shift = self.offsets[some] - (np.cumsum(lengths) - lengths)
            out.append(self.bytes[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes())
        return b"".join(out)


class BpeEncoder:
    def __init__(self, vocabulary: ByteVocabulary):
        self.special_ids = vocabulary.special
        self.special = vocabulary.special_pattern()
        self.lengths = {i: len(token) for i, token in vocabulary.tokens.items()}
        self.may_follow = PairTable(vocabulary)
        ids = {token: i for i, token in vocabulary.tokens.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.shorter = {
            i: next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), None) for token, i in ids.items()
        }
        self.by_piece = UnitCache(lambda piece: array("i", self.encode_piece(piece.encode())).tobytes())
        self.by_unit = UnitCache(self.encode_unit)

    def forget(self) -> None:
        """Free what earlier texts left in the caches."""
        self.by_piece.forget()
        self.by_unit.forget()
        self.may_follow.clear()

    def encode_unit(self, unit: str) -> bytes:
        found = pieces(" " + unit)
        if len(found) == 1:  # the unit's own entry is enough
            return array("i", self.encode_piece(found[0].encode())).tobytes()
        return b"".join(map(self.by_piece.__getitem__, found))

    def encode_piece(self, piece: bytes) -> list[int]:
        longest: list = [None] * len(piece)
        for end, (length, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - length + 1] = token  # matches come by their ends, so the longest comes last
        out: list[int] = []
        dead = bytearray(len(piece) + 1)  # places from which the rest cannot be encoded
        at, token = 0, longest[0] if piece else None
        lengths, shorter, may_follow = self.lengths, self.shorter, self.may_follow
        while at < len(piece):
            while token is not None and (dead[at + lengths[token]] or out and not may_follow[out[-1], token]):
                token = shorter[token]
            if token is not None:
                out.append(token)
                at += lengths[token]
                token = longest[at] if at < len(piece) else None
            elif out:
                dead[at] = 1
                last = out.pop()
                at -= lengths[last]
                token = shorter[last]
            else:
                raise ValueError("the vocabulary lacks some bytes")
        return out

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers; a special string inside it is one token."""
        if self.special is not None and len(parts := self.special.split(text)) > 1:
            ids = [np.int32(self.special_ids[p]).tobytes() if i % 2 else self.encode_plain(p) for i, p in enumerate(parts)]
            return b"".join(ids)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        first, *rest = spaced_units(text)
        return b"".join([*map(self.by_piece.__getitem__, pieces(first)), *map(self.by_unit.__getitem__, rest)])


@lru_cache(maxsize=2)
def bpe_encoder(path: str) -> BpeEncoder:
    """One encoder for each vocabulary and Python worker."""
    return BpeEncoder(ByteVocabulary.load(path))


@lru_cache(maxsize=2)
def token_table(path: str) -> TokenTable:
    """One table for each vocabulary and Python worker."""
    return TokenTable(ByteVocabulary.load(path))


def in_slices(batch: pa.Array, convert: Callable[[pa.Array], pa.Array], empty: pa.DataType) -> pa.Array:
    """The batch converted a few rows at a time, so that few of them are Python objects at once."""
    parts = [convert(batch.slice(first, TEXTS_AT_A_TIME)) for first in range(0, len(batch), TEXTS_AT_A_TIME)]
    return pa.concat_arrays(parts) if parts else pa.array([], empty)


def ids_of(encoder: BpeEncoder, texts: pa.Array) -> pa.ListArray:
    ids = [None if text is None else encoder.encode(text) for text in texts.to_pylist()]
    ends = np.cumsum([0, *(len(x or b"") // 4 for x in ids)], dtype=np.int32)
    missing = np.array([*(x is None for x in ids), False])
    offsets = pa.array(ends, pa.int32(), mask=missing if missing.any() else None)
    values = pa.py_buffer(b"".join(x for x in ids if x))
    return pa.ListArray.from_arrays(offsets, pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, values]))


def texts_of(table: TokenTable, ids: pa.ListArray) -> pa.StringArray:
    rows = (row.values for row in ids)
    texts = [None if row is None else table.decode(row.to_numpy(zero_copy_only=False)).decode("utf-8", "replace") for row in rows]
    return pa.array(texts, pa.string())


def encoded(text: Column, vocabulary_path: str) -> Column:
    """Token ids of a text column as an array of integers; null for null."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = bpe_encoder(vocabulary_path)
        for batch in batches:
            yield in_slices(batch, lambda texts: ids_of(encoder, texts), pa.list_(pa.int32()))

    return encode(text)


def decoded(ids: Column, vocabulary_path: str) -> Column:
    """The text of an array of token ids; bytes that are no UTF-8 become U+FFFD, null stays null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_table(vocabulary_path)
        for batch in batches:
            yield in_slices(batch, lambda ids: texts_of(table, ids), pa.string())

    return decode(ids)


def round_trip(text: Column, vocabulary_path: str, keep_caches: bool = True) -> Column:
    """A struct of the text's ``token_ids`` and of the text ``decoded`` from them; both null for null.

    One Python worker does both, where ``decoded(encoded(...))`` would keep two of them busy in each task.
    Spark keeps idle workers. Without ``keep_caches`` they give back the memory of the encoder's caches after each
    task, for jobs that also do other work; this costs some speed.
    """
    kind = pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("token_ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, table = bpe_encoder(vocabulary_path), token_table(vocabulary_path)

        def both(texts: pa.Array) -> pa.Array:
            ids = ids_of(encoder, texts)
            return pa.StructArray.from_arrays([ids, texts_of(table, ids)], fields=list(kind))

        for batch in batches:
            yield in_slices(batch, both, kind)
        if not keep_caches:
            encoder.forget()

    return there_and_back(text)


def encode_documents(docs: DataFrame, vocabulary_path: str, keep_caches: bool = True) -> DataFrame:
    """All columns of the documents with ``token_ids`` and the text ``decoded`` from them; null texts count as empty.

    Columns that already have these names are replaced.
    """
    both = docs.withColumn("token_ids", round_trip(text_of(), vocabulary_path, keep_caches))
    return both.withColumns({"token_ids": F.col("token_ids.token_ids"), "decoded": F.col("token_ids.decoded")})


def run_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded text."""
    path = os.path.join(default_tokenizer_dir(), "byte_bpe_50k.json")
    return encode_documents(read_documents(spark, tables_dir).select("doc_id", "text"), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
