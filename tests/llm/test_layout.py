from collections import Counter

from eventstrata.llm.label_shards import shard_documents
from eventstrata.llm.source_mixing import mix_sources
from tests.llm.conftest import SCHEMA, prose


def test_shards_are_even_and_keep_copies_together(table, odd_rows):
    rows = [(i, prose(i // 2, 20)) for i in range(100, 500)] + [(i, "one large group") for i in range(500, 560)] + odd_rows
    placed = shard_documents(table([*rows, rows[0]]), n_shards=4).collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == len(rows) + 1 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))
    shard_of = {r.doc_id: r.shard for r in placed}
    together = sum(shard_of[i] == shard_of[i + 1] for i in range(100, 500, 2))
    assert together > 150  # 50 by chance
    assert shard_documents(table([])).count() == 0


def test_groups_share_a_shard_where_they_fit(table):
    texts = ["larger than a shard"] * 350 + ["fits a shard"] * 200 + [f"pair {i // 2}" for i in range(300)] + [f"single {i}" for i in range(350)]
    placed = shard_documents(table(list(enumerate(texts))), n_shards=4).collect()
    groups = {}
    for r in placed:
        groups.setdefault(texts[r.doc_id], Counter())[r.shard] += 1
    assert sorted(Counter(r.shard for r in placed).values()) == [300] * 4
    assert sorted(groups.pop("larger than a shard").values()) == [50, 300]
    assert all(len(shards) == 1 for shards in groups.values())


def test_mix_meets_weights_and_repeats(spark, table, odd_rows):
    rows = [(i, f"text {i}", "en", source, "x", 1) for i, source in enumerate(["a"] * 3000 + ["b"] * 300 + [None] * 30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {"a": 2.0, "b": 1.0}, size=2.0)
    counts = Counter(r.source for r in mixed.collect())
    for source, share in (("a", 0.5), ("b", 0.25), (None, 0.25)):  # the null source has weight 1
        assert abs(counts[source] / (2 * len(rows)) - share) < 0.04
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs.repartition(7), {"a": 2.0, "b": 1.0}, size=2.0).collect()))
    assert "b" not in {r.source for r in mix_sources(docs, {"b": 0.0}).collect()}
    assert mix_sources(table(odd_rows)).count() > 0
    assert mix_sources(table([])).count() == 0
