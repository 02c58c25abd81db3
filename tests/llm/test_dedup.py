import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from eventstrata.llm.jaccard_join import drop_near_copies, similar_components, sketches
from eventstrata.llm.recipe_dedup import copy_groups, drop_copies
from eventstrata.llm.repeated_passages import compared_runs, remove_repeats
from tests.llm.conftest import prose


def test_exact_copies(table, odd_rows):
    groups = defaultdict(list)
    for i, text in odd_rows:
        groups[text or ""].append(i)
    expected = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {r.doc_id: tuple(r)[1:] for r in copy_groups(table(odd_rows)).collect()} == expected
    kept = drop_copies(table([*odd_rows, odd_rows[8], (None, "alone"), (None, odd_rows[0][1])]))
    assert kept.columns == table([]).columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*(max(ids) for ids in groups.values()), None])
    assert drop_copies(table([])).count() == 0


def brute_components(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_copies_match_brute_force(table, odd_rows):
    edits = []
    for n in range(40):  # near copies that are linked only through others
        words = prose(9, 100).split()
        words[(n * 7) % 100] = words[(n * 13) % 100] = f"edit{n}"
        edits.append((100 + n, " ".join(words)))
    rows = [*odd_rows, *edits]
    assert {r.doc_id: tuple(r)[1:] for r in similar_components(table(rows)).collect()} == brute_components(rows)
    kept = [r.doc_id for r in drop_near_copies(table(rows)).collect()]
    assert sorted(kept) == sorted(i for i, (_, component) in brute_components(rows).items() if i == component)
    assert similar_components(table([])).count() == 0


def test_sketches_differ_no_more_than_their_sets():
    random = np.random.default_rng(3)
    pool = np.unique(random.integers(0, 1 << 64, 3000, dtype=np.uint64))
    sets = [pool[random.random(len(pool)) < share] for share in (0, 0.01, 0.1, 0.1, 0.5, 1, 1)]
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    found = sketches(rows, np.concatenate(sets), len(sets)).reshape(len(sets), -1)
    for a, b in combinations(range(len(sets)), 2):
        differ = int(np.bitwise_count(found[a] ^ found[b]).sum())
        assert differ <= len(np.setxor1d(sets[a], sets[b]))
        assert (differ == 0) == np.array_equal(sets[a], sets[b])


def brute_repeats(rows, length, keep_first):
    places = defaultdict(list)
    for i, text in sorted(rows):
        content = (text or "").encode()
        for at in range(len(content) - length + 1):
            places[content[at : at + length]].append((i, at))
    covered = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for i, at in found[1:] if keep_first else found:
                covered[i].update(range(at, at + length))
    return {i: bytes(b for at, b in enumerate((text or "").encode()) if at not in covered[i]) for i, text in rows}


def test_repeated_passages_match_brute_force(table, odd_rows):
    rows = [r for r in odd_rows if r[0] != 13]
    for keep_first in (True, False):
        cut = remove_repeats(table(rows), keep_first=keep_first).collect()
        expected = brute_repeats(rows, 400, keep_first)
        assert {r.doc_id: bytes(r.kept) for r in cut} == expected
        assert all(r.n_bytes - r.n_removed == len(r.kept) for r in cut)
    assert remove_repeats(table([])).count() == 0


def test_text_longer_than_a_slice_is_read_in_parts(table, monkeypatch):
    monkeypatch.setattr("eventstrata.llm.repeated_passages.STARTS_TOGETHER", 1 << 20)
    passage = prose(2, 120)
    text = prose(1, 260_000)
    while passage in text or len(text) < 1_200_000:
        text += " " + prose(len(text), 50_000)
    at = (1 << 20) - 300  # the passage lies across the end of the first part
    long_text = text[:at] + passage + text[at:]
    cut = {r.doc_id: r for r in remove_repeats(table([(1, "x" + passage), (2, long_text)])).collect()}
    assert cut[1].n_removed == 0 and cut[2].kept.decode() == text[:at] + text[at:]


def test_passage_in_many_documents_is_compared_in_parts(table, monkeypatch):
    rows = [(i, prose(1000 + i, 60) + " " + prose(2, 120) + " " + prose(1000 + i // 2, 60)) for i in range(60)]
    largest = []

    def compared(pieces, length):
        largest.append(pieces.groupBy("anchor").count().agg({"count": "max"}).first()[0] or 0)
        return compared_runs(pieces, length)

    monkeypatch.setattr("eventstrata.llm.repeated_passages.compared_runs", compared)
    monkeypatch.setattr("eventstrata.llm.repeated_passages.RUNS_TOGETHER", 20, raising=False)
    for keep_first in (True, False):
        cut = remove_repeats(table(rows), keep_first=keep_first).collect()
        assert {r.doc_id: bytes(r.kept) for r in cut} == brute_repeats(rows, 400, keep_first)
    assert max(largest) <= 20
