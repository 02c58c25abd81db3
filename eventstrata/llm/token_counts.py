"""Token counts by byte-pair merging with a heap over a linked list.

The bytes of a piece are a linked list of symbols. The heap gives the adjacent pair of lowest rank, the
leftmost first; merging it offers the new symbol's pairs to its neighbours. Each merge removes one symbol,
so the count is the number of bytes minus the number of merges, and no token ids are looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.byte_vocabulary import ByteVocabulary, UnitCache, default_tokenizer_dir, pieces, spaced_units
from eventstrata.llm.rows import read_documents, text_of

#: Texts turned into Python strings at a time.
TEXTS_AT_A_TIME = 256


class TokenCounter:
    """Symbols are numbers: a byte is its value, and what the merge of rank r makes is 256 + r."""

    def __init__(self, vocabulary: ByteVocabulary):
        symbols = {bytes([b]): b for b in range(256)}
        symbols |= {a + b: 256 + rank for rank, (a, b) in reversed([*enumerate(vocabulary.merges)])}
        self.ranks = {symbols[a] << 32 | symbols[b]: rank for rank, (a, b) in enumerate(vocabulary.merges)}
        self.made = [symbols[a + b] for a, b in vocabulary.merges]
        self.special = vocabulary.special_pattern()
        self.by_piece = UnitCache(lambda piece: self.count_piece(piece.encode()))
        self.by_unit = UnitCache(lambda unit: sum(map(self.by_piece.__getitem__, pieces(" " + unit))))

    def count_piece(self, piece: bytes) -> int:
        """Symbols left of a piece once no pair can be merged."""
        symbols, end, rank_of, made = [*piece, -1], len(piece), self.ranks.get, self.made
        heap = []  # each pair as rank << 32 | place of its left symbol
        left_symbol = symbols[0]
        for right in range(1, end):
            right_symbol = symbols[right]
            if (rank := rank_of(left_symbol << 32 | right_symbol)) is not None:
                heap.append(rank << 32 | right - 1)
            left_symbol = right_symbol
        if not heap:
            return end
        heapify(heap)
        following, previous = [*range(1, end + 1), end], [*range(-1, end)]
        merges = 0
        while heap:
            pair = heappop(heap)
            rank, left = pair >> 32, pair & 0xFFFFFFFF
            right = following[left]
            if rank_of(symbols[left] << 32 | symbols[right]) != rank:
                continue  # one of the two symbols has been merged since
            new = symbols[left] = made[rank]
            symbols[right] = -1
            merges += 1
            after = following[left] = following[right]
            previous[after] = left
            if (rank := rank_of(new << 32 | symbols[after])) is not None:
                heappush(heap, rank << 32 | left)
            before = previous[left]
            if before >= 0 and (rank := rank_of(symbols[before] << 32 | new)) is not None:
                heappush(heap, rank << 32 | before)
        return end - merges

    def count(self, text: str) -> int:
        """Tokens of a text; a special string inside it is one token."""
        if self.special is not None and len(parts := self.special.split(text)) > 1:
            return sum(map(self.count_plain, parts[::2])) + len(parts) // 2
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        first, *rest = spaced_units(text)
        return sum(map(self.by_piece.__getitem__, pieces(first))) + sum(map(self.by_unit.__getitem__, rest))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter for each vocabulary and Python worker."""
    return TokenCounter(ByteVocabulary.load(path))


def n_tokens(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of a text column; null for null.

    ``vocabulary_path`` names a byte-level vocabulary file that every executor can read.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(vocabulary_path)
        for batch in batches:
            counts = []
            for first in range(0, len(batch), TEXTS_AT_A_TIME):
                texts = batch.slice(first, TEXTS_AT_A_TIME).to_pylist()
                counts += [None if text is None else counter.count(text) for text in texts]
            yield pa.array(counts, pa.int64())

    return count(text)


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; null texts count as empty.

    Repeated rows and null ids stay as they are; other columns are dropped.
    """
    counted = docs.select("doc_id", text_of().alias("text")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n_tokens(F.col("text"), vocabulary_path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts(read_documents(spark, tables_dir), os.path.join(default_tokenizer_dir(), "byte_bpe_50k.json"))
