"""Stupid-backoff language-model scores of documents, learnt from the whole corpus.

The score of a word after another is ``count(pair) / count(first word)``; if no other document has the pair, it
is 0.4 times the second word's share of all words. A document's own pairs are no evidence for it.

Words and pairs are counted in tables dealt out by hash, and the counts are joined back to the texts. So that a
corpus of many more pairs than documents can be moved, they travel in packed columns, one row for a chunk of
documents and a part of the hash range. A chunk lists every word and pair once, with how often it has it, so the
most common ones are no more work for a part than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.packed_text import mixed, text_slices, word_hashes
from eventstrata.llm.rows import read_documents

BACKOFF = 0.4
#: Words of the corpus for each part of the hash range, and words whose counts are asked for together. Raise both for
#: larger corpora.
WORDS_IN_PART = 1_500_000
WORDS_IN_CHUNK = 1_000_000


def word_pairs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the pair that ends at each word, whether the word has one before it in its row)."""
    follows = np.ones(len(words), dtype=bool)
    follows[offsets[:-1][offsets[:-1] < len(words)]] = False
    before = np.concatenate([words[:1], words[:-1]])
    return mixed(before * np.uint64(0x9FB21C651E98DF25) + words), follows


def to_planes(values: np.ndarray, first: int = 0, last: int = 8) -> bytes:
    """Bytes ``first`` to ``last`` of 64-bit values, all first bytes before all second ones, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, first:last].T.tobytes()


def from_planes(planes: bytes, first: int = 0, last: int = 8) -> np.ndarray:
    values = np.zeros((len(planes) // (last - first), 8), np.uint8)
    values[:, first:last] = np.frombuffer(planes, np.uint8).reshape(last - first, -1).T
    return values.view("<u8").ravel()


def count_words(docs: DataFrame) -> int:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = sum(len(word_hashes(data, offsets)[0]) for _, data, offsets in text_slices(batch.column(0)))
            yield pa.RecordBatch.from_pydict({"n": [n]})

    return docs.select("text").mapInArrow(run, "n long").agg(F.sum("n")).first()[0] or 0


def by_part(keys: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """(order of the keys by part of the hash range, where each part starts and ends in it)."""
    part = (keys % np.uint64(n_parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(n_parts + 1))


PACKED = "part int, chunk long, keys binary, counts binary, ids array<long>, sizes array<long>, vocabulary binary, words binary"
COUNTED = "part int, chunk long, counts binary, ids array<long>, sizes array<long>, vocabulary binary, words binary"


def packed_counts(docs: DataFrame, n_parts: int) -> DataFrame:
    """Counts of the words and pairs in each chunk of docs (doc_id, text), by part of the hash range.

    Of each chunk, one part also has the documents: their ids, numbers of words, and words.
    """
    longs, raw = pa.list_(pa.int64()), pa.binary()
    kinds = {"part": pa.int32(), "chunk": pa.int64(), "keys": raw, "counts": raw, "ids": longs, "sizes": longs, "vocabulary": raw, "words": raw}

    def chunk_rows(number: int, ids: pa.Array, words: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        pairs, follows = word_pairs(words, np.cumsum([0, *sizes]))
        keys, counts = np.unique(np.concatenate([words, pairs[follows]]), return_counts=True)
        order, ends = by_part(keys, n_parts)
        vocabulary, places = np.unique(words, return_inverse=True)
        home = int(mixed(np.array([number], np.uint64))[0] % np.uint64(n_parts))
        documents = {"ids": ids.to_pylist(), "sizes": sizes.tolist(), "vocabulary": vocabulary.tobytes(), "words": to_planes(places, 0, 4)}
        rows = []
        for part in range(n_parts):
            chosen = order[ends[part] : ends[part + 1]]
            if len(chosen) or part == home:
                # the upper 48 bits tell the keys of a part apart
                row = {"part": part, "chunk": number, "keys": to_planes(keys[chosen], 2), "counts": to_planes(counts[chosen], 0, 4)}
                rows.append(row | documents if part == home else row)
        return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, words, sizes = [], [], []
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                found, word_offsets = word_hashes(data, offsets)
                ids.append(batch.column(0).slice(first, len(offsets) - 1))
                words.append(found)
                sizes.append(np.diff(word_offsets))
                if sum(map(len, words)) >= WORDS_IN_CHUNK:
                    yield chunk_rows(number, pa.concat_arrays(ids), np.concatenate(words), np.concatenate(sizes))
                    number += 1
                    ids, words, sizes = [], [], []
        if ids:
            yield chunk_rows(number, pa.concat_arrays(ids), np.concatenate(words), np.concatenate(sizes))

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)


def add_counts(table: pa.Table) -> pa.Table:
    """Replaces each chunk's counts in one part of the hash range by those of the whole corpus."""
    keys = [from_planes(x.as_py(), 2) for x in table.column("keys")]
    ends = np.cumsum([len(x) for x in keys])
    keys = np.concatenate(keys)
    counts = np.concatenate([from_planes(x.as_py(), 0, 4) for x in table.column("counts")])
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    if len(keys):
        counts[order] = np.add.reduceat(counts[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    totals = pa.array([to_planes(x) for x in np.split(counts, ends[:-1])], pa.binary())
    return table.drop_columns(["keys"]).set_column(2, "counts", totals)


def own_counts(pairs: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """How often the document of each pair has it."""
    order = np.lexsort((documents, pairs))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (pairs[order[1:]] != pairs[order[:-1]]) | (documents[order[1:]] != documents[order[:-1]])
    own = np.empty(len(order), np.int64)
    own[order] = np.diff(np.append(np.flatnonzero(new), len(order)))[np.cumsum(new) - 1]
    return own


def backoff_scores(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` for every row.

    ``log_score`` is the sum over all words of the logarithm of their scores; the mean is null for texts without
    words, null texts among them. Repeated rows are documents of their own and count as evidence for each other.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n_words = count_words(docs)
    n_parts = 1 + n_words // WORDS_IN_PART

    def score_chunk(table: pa.Table) -> pa.Table:
        """Joins the counts from all parts to the words and pairs of one chunk's documents."""
        table = table.sort_by("part")
        home = table.filter(table.column("ids").is_valid()).to_pylist()[0]
        words = np.frombuffer(home["vocabulary"], np.uint64)[from_planes(home["words"], 0, 4).astype(np.int64)]
        sizes = np.array(home["sizes"], np.int64)
        pairs, follows = word_pairs(words, np.cumsum([0, *sizes]))
        keys, places = np.unique(np.concatenate([words, pairs[follows]]), return_inverse=True)
        totals = np.empty(len(keys), np.int64)
        totals[by_part(keys, n_parts)[0]] = np.concatenate([from_planes(x.as_py()) for x in table.column("counts")])
        word_counts, pair_counts = np.split(totals[places], [len(words)])
        documents = np.repeat(np.arange(len(sizes)), sizes)
        scores = np.log(word_counts) - np.log(max(1, n_words))
        second = np.flatnonzero(follows)
        seen = pair_counts > own_counts(places[len(words) :], documents[second])
        scores[second] = np.where(seen, np.log(pair_counts) - np.log(word_counts[second - 1]), scores[second] + np.log(BACKOFF))
        sums = np.bincount(documents, scores, minlength=len(sizes)).astype(float)  # whole numbers if there are no words
        return pa.table({"doc_id": pa.array(home["ids"], pa.int64()), "n_words": sizes, "log_score": sums})

    counted = packed_counts(docs, n_parts).groupBy("part").applyInArrow(add_counts, COUNTED)
    scores = counted.groupBy("chunk").applyInArrow(score_chunk, "doc_id long, n_words long, log_score double")
    return scores.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def run_backoff_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, given all the others."""
    return backoff_scores(read_documents(spark, tables_dir))
