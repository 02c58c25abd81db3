"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from eventstrata.llm.periodic_runs import periodic_runs, run_report, runs_of
from eventstrata.llm.run_length_grammar import common_extensions, recompressed


def brute_runs(words):
    numbers = np.unique(words, return_inverse=True)[1]
    found = {}
    for q in range(1, len(words) // 3 + 1):
        same = np.concatenate([[False], numbers[q:] == numbers[:-q], [False]])
        begins, ends = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
        for i, j in zip(begins.tolist(), ends.tolist()):
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def brute_collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng):
    """Invented words with repeated and nested repeated stretches."""
    words = []
    for _ in range(rng.randrange(6)):
        part = [rng.choice("abcé") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.3:
            part = part * rng.randrange(1, 5) + [rng.choice("xy")]
        words += part * rng.choice([1, 1, 3, 4, 9, 30]) + part[: rng.randrange(len(part))]
    return rng.choice(["", " ", "\n\t"]) + "".join(w + rng.choice([" ", "  ", "\n"]) for w in words)[: rng.choice([-1, None])]


def test_runs_of_random_texts():
    rng = random.Random(5)
    texts = [random_text(rng) for _ in range(1500)] + [None, "", " ", "a " * 5000, "a b " * 12, "a b " * 11 + "a", "x"]
    got = [row for part in runs_of(pa.array(texts)) for row in part.to_pylist()]
    assert len(got) == len(texts)
    for text, row in zip(texts, got):
        words = words_of(text)
        expected = brute_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == expected, text
        assert row["collapsed"] == brute_collapsed(words, expected)
    assert sum(len(row["runs"]) > 1 for row in got) > 100


def test_extensions_in_both_directions():
    rng = np.random.default_rng(3)
    symbols = np.concatenate([[98], np.tile(rng.integers(0, 3, 40), 5), np.zeros(50, int), rng.integers(0, 2, 200), np.zeros(31, int), [99]])
    a, b = np.triu_indices(len(symbols), 1)
    for levels, row in ((recompressed(symbols), symbols), ([x.backwards() for x in recompressed(symbols)], symbols[::-1])):
        got = common_extensions(levels, a, b)
        for i in rng.integers(0, len(a), 3000):
            same = row[a[i] : len(row) - b[i] + a[i]] == row[b[i] :]
            assert got[i] == (len(same) if same.all() else np.argmin(same))


def test_report_of_odd_rows(table, odd_rows):
    rows = [*odd_rows, odd_rows[0], (16, "one two three " * 9 + "four " * 80), (17, "a " * 24 + "x " + "b " * 24)]
    got = {r.doc_id: r for r in run_report(table(rows)).collect()}
    assert len(got) == len(rows) - 1 and run_report(table(rows)).count() == len(rows)
    for doc_id, text in rows:
        words, row = words_of(text), got[doc_id]
        runs = brute_runs(words)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
        listing = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert (row.n_runs, row.runs_sha256) == (len(runs), hashlib.sha256(listing.encode()).hexdigest())
        assert row.collapsed_sha256 == hashlib.sha256(brute_collapsed(words, runs).encode()).hexdigest()
    assert run_report(table([])).count() == 0
    assert table(rows).select(periodic_runs("text")).count() == len(rows)
