"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents start in shards picked by hash, and a group of linked documents asks for
the shard where most of it is. As a document has one group, one round settles what each group wants. Requests are
granted to whole groups, largest first, as long as a shard's equal share has room; the others get the shard with
most room. Only a group that fits nowhere is split, over as few shards as hold it. Documents without links then
fill up the shards, so that row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventstrata.llm.rows import numbered, read_documents, text_of
from eventstrata.session import checkpointed

#: Rows that one task numbers at a time.
ROWS_PER_BUCKET = 20_000

#: Groups larger than one in so many rows of a shard are placed one by one, smaller ones in as many parcels a shard.
PARCELS = 200


def even_shares(total: int, n_shards: int) -> list[int]:
    return [total // n_shards + (s < total % n_shards) for s in range(n_shards)]


def grant_room(wishes: list[tuple[int, int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """(parcel, first, end, shard): which rows of each parcel go where, given (parcel, wanted shard, rows)."""
    room, spans = list(room), []
    for parcel, wish, size in sorted(wishes, key=lambda x: (-x[2], x[0])):
        first = 0
        while first < size:
            left = size - first
            shard = wish if room[wish] >= left else max(range(len(room)), key=room.__getitem__)
            taken = min(left, room[shard])
            spans.append((parcel, first, first + taken, shard))
            room[shard] -= taken
            first += taken
    return spans


def with_slots(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Adds gapless slots from 0 for each key; rows are numbered within a bucket, after those of the buckets before it."""
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "bucket").count().select(
        key, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy(key, "bucket").orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(starts, [key, "bucket"])
    return ranked.withColumn("slot", F.col("start") + F.col("rank")).drop("bucket", "start", "rank")


def propagate(labels: DataFrame, links: DataFrame, n_shards: int) -> DataFrame:
    """(row, shard, linked) with groups together; links are (row, hub): rows that share a hub are a group.

    A hub stands for links between all its rows without listing the pairs.
    """
    total = labels.count()
    large = F.col("size") > total // (n_shards * PARCELS)
    groups = (
        links.join(labels, "row")
        .groupBy("hub", "shard")
        .count()
        .groupBy("hub")
        .agg(F.sum("count").alias("size"), F.max(F.struct("count", F.xxhash64("hub", "shard").alias("tie"), "shard")).alias("pull"))
        .select("hub", "size", F.col("pull.shard").alias("wish"), large.alias("large"))
    )
    small_parcel = F.col("wish") * PARCELS + F.pmod(F.xxhash64("hub"), F.lit(PARCELS))
    groups = checkpointed(groups.withColumn("parcel", F.when(F.col("large"), F.xxhash64("hub")).otherwise(small_parcel)))
    wishes = groups.groupBy("parcel").agg(F.min("wish"), F.sum("size")).collect()  # 2 * n_shards * PARCELS rows at most
    spans = grant_room([tuple(w) for w in wishes], even_shares(total, n_shards))
    split = sorted({parcel for parcel, first, _, _ in spans if first})  # each fills a shard, so there are few
    members = links.join(groups.select("hub", "parcel", "large"), "hub")
    is_split = F.col("parcel").isin(split)
    spread = F.pmod(F.xxhash64("row"), F.lit(1 + total // ROWS_PER_BUCKET))
    placed = members.filter(~is_split).select("row", "parcel", F.lit(0).cast("long").alias("slot"))
    if split:
        cut = members.filter(is_split).withColumn("bucket", F.when(F.col("large"), spread).otherwise(0))
        placed = placed.union(with_slots(cut, "parcel", "hub", "row").select("row", "parcel", "slot"))
    targets = labels.sparkSession.createDataFrame(spans, "parcel long, first long, end long, target int")
    placed = placed.join(F.broadcast(targets), "parcel").filter("slot >= first and slot < end").select("row", "target")
    return labels.join(placed, "row", "left").select(
        "row", F.coalesce("target", "shard").alias("shard"), F.col("target").isNotNull().alias("linked")
    )


def level(labels: DataFrame, n_shards: int) -> DataFrame:
    """(row, shard, slot) with gapless slots from 0 and row counts at most one apart.

    Takes (row, shard, linked). Rows are numbered within buckets of a shard, linked rows in the first
    buckets, and a bucket's numbers start after those of the buckets before it. Rows numbered beyond
    their shard's quota go to the ends of the shards that lack rows.
    """
    labels = checkpointed(labels)
    sizes = dict(labels.groupBy("shard").count().collect())  # one row per shard
    sizes = [sizes.get(s, 0) for s in range(n_shards)]
    total = sum(sizes)
    buckets = 1 + total // (n_shards * ROWS_PER_BUCKET)
    placed = labels.withColumn(
        "bucket",
        F.pmod(F.xxhash64("row", F.lit("bucket")), F.lit(buckets)) + F.when(F.col("linked"), 0).otherwise(buckets),
    )
    slots = with_slots(placed, "shard", "row")
    quotas = even_shares(total, n_shards)
    spare, lack = 0, 0
    spare_starts, lacking = [], []
    for shard in range(n_shards):
        spare_starts.append(spare)
        spare += max(0, sizes[shard] - quotas[shard])
        if sizes[shard] < quotas[shard]:
            lacking.append((lack, shard, sizes[shard]))
            lack += quotas[shard] - sizes[shard]
    of = lambda values: F.array(*[F.lit(v).cast("long") for v in values])[F.col("shard")]
    slots = slots.select("row", "shard", "slot").withColumn(
        "surplus", F.when(F.col("slot") >= of(quotas), of(spare_starts) + F.col("slot") - of(quotas))
    )
    shard, slot = F.col("shard"), F.col("slot")
    for start, target, size in lacking:
        shard = F.when(F.col("surplus") >= start, F.lit(target)).otherwise(shard)
        slot = F.when(F.col("surplus") >= start, F.col("surplus") - start + size).otherwise(slot)
    return slots.select("row", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def shard_documents(
    docs: DataFrame, n_shards: int = 16, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every row's shard and slot; documents with equal texts are linked.

    Columns: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. The law is ``rows``: row counts
    of shards differ by one at most, so ``grown_shard`` is null. Null texts count as empty, repeated and
    null ids are rows of their own, and an empty table gives an empty result. A group of copies larger
    than a shard fills one or more shards, and the rest of it stays together where it fits.
    """
    text = text_of(text_column)
    rows = numbered(
        docs,
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("hub"),
    )
    shared = rows.groupBy("hub").count().filter("count > 1").select("hub")
    links = checkpointed(rows.select("row", "hub").join(shared, "hub").select("row", "hub"))
    start = rows.select("row", F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int").alias("shard"))
    placed = level(propagate(start, links, n_shards), n_shards)
    return rows.join(placed, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards with equal row counts, equal texts together."""
    return shard_documents(read_documents(spark, tables_dir))
