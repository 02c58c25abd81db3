import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventstrata.llm.backoff_scores import backoff_scores
from eventstrata.llm.order_minhash import fingerprint, likeness
from eventstrata.llm.quality_machine import drop_low_quality, quality_scores
from tests.llm.conftest import prose


def test_backoff_scores_match_counting(table, odd_rows, monkeypatch):
    monkeypatch.setattr("eventstrata.llm.backoff_scores.WORDS_IN_PART", 5_000)
    rows = [*odd_rows, (20, odd_rows[0][1] + " more")]
    words = {i: (text or "").lower().split() if i != 12 else (text or "").split(" ") for i, text in rows}
    words = {i: [w for w in found if w] for i, found in words.items() if i != 12}
    rows = [r for r in rows if r[0] != 12]
    singles = Counter(w for found in words.values() for w in found)
    pairs = Counter(p for found in words.values() for p in zip(found, found[1:]))
    total = sum(singles.values())
    scores = {r.doc_id: r for r in backoff_scores(table(rows)).collect()}
    assert len(scores) == len(rows)
    for i, found in words.items():
        own = Counter(zip(found, found[1:]))
        score = math.log(singles[found[0]] / total) if found else 0.0
        for a, b in zip(found, found[1:]):
            known = pairs[a, b] > own[a, b]
            score += math.log(pairs[a, b] / singles[a]) if known else math.log(0.4 * singles[b] / total)
        assert scores[i].n_words == len(found)
        assert scores[i].log_score == pytest.approx(score, rel=1e-9)
    assert backoff_scores(table([])).count() == 0


def test_fingerprints_follow_edits_and_order(table, odd_rows):
    base = prose(1, 400).split()
    edited = [*base[:100], "new", *base[101:]]
    swapped = [*base[200:], *base[:200]]
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(swapped)), (4, prose(2, 400)), (5, " ".join(base))]
    prints = table(rows).select("doc_id", fingerprint(F.col("text")).alias("p"))
    first = prints.filter("doc_id = 1").select(F.col("p").alias("q"))
    near = {r.doc_id: r.near for r in prints.crossJoin(first).select("doc_id", likeness(F.col("p"), F.col("q")).alias("near")).collect()}
    assert near[5] == 1.0 and near[2] > 0.8 and near[4] == 0.0
    assert near[4] < near[3] < near[2]
    odd = table(odd_rows).select("doc_id", fingerprint(F.col("text")).alias("p")).collect()
    by_id = {r.doc_id: r.p for r in odd}
    assert by_id[4] == by_id[5] == by_id[6] and by_id[1] == by_id[2] != by_id[3]


def test_quality_is_learnt_from_text(spark, table, odd_rows):
    # invented shouting stands for poor text
    rows = [(i, prose(i, 80) if i % 3 else prose(i, 80).upper().replace(" ", "!! ")) for i in range(100, 700)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i, _ in rows] + [(None, 1, 0), (101, None, 0)], "doc_id long, quality int, toxic int")
    scores = quality_scores(table([*rows, *odd_rows]), labels).collect()
    assert len(scores) == len(rows) + len(odd_rows)
    assert all(0 <= r.score <= 1 for r in scores)
    unseen = [r for r in scores if r.held_out and r.doc_id >= 100]
    assert len(unseen) > 50 and sum(r.predicted == int(r.doc_id % 3 > 0) for r in unseen) > 0.95 * len(unseen)
    assert drop_low_quality(table(rows), labels.limit(0)).count() == len(rows)
    assert quality_scores(table([]), labels).count() == 0
