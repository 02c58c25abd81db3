"""Exact de-duplication through chunk recipes.

A text is cut where its own content says so (after a sentence end or line break, once a chunk is long
enough), so equal passages give equal chunks wherever they stand. Each distinct chunk gets one
identifier, and a document becomes its recipe: the ordered list of chunk identifiers. Two texts are
equal exactly when their recipes are. Only digests and identifiers are shuffled; texts stay where they
were read, however long they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.rows import numbered, read_documents, text_of
from eventstrata.session import checkpointed

#: A chunk ends at the first sentence end or line break after 1,024 characters, or after 8,192 characters.
CHUNK_PATTERN = r"(?s).{1024,8192}?(?:[.!?]\s|\n)|.{1,8192}"

#: Up to so many ids with their digests (about 100 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 200_000


def chunk_recipes(entries: DataFrame) -> DataFrame:
    """(row, recipe) from entries (row, chunks), where a chunk is (digest, n_bytes, check).

    A chunk's identifier is the place of its first occurrence. It is verified: every chunk under one
    digest must agree in length and in a second, independent hash, or the job stops.
    """
    placed = entries.select("row", F.posexplode("chunks").alias("place", "chunk")).select(
        "row", "place", "chunk.digest", F.struct("chunk.n_bytes", "chunk.check").alias("proof")
    )
    dictionary = (
        placed.groupBy("digest")
        .agg(
            F.min(F.struct("row", "place")).alias("chunk_id"),
            F.min("proof").alias("least"),
            F.max("proof").alias("most"),
        )
        .select(
            F.col("digest"),
            F.when(F.col("least") == F.col("most"), F.col("chunk_id"))
            .otherwise(F.raise_error(F.lit("two different chunks share a digest")))
            .alias("chunk_id"),
        )
    )
    recipes = (
        placed.join(dictionary, "digest")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("place", "chunk_id"))).alias("steps"))
        .select("row", F.col("steps.chunk_id").alias("recipe"))
    )
    nothing = F.array().cast(recipes.schema["recipe"].dataType)
    return entries.select("row").join(recipes, "row", "left").withColumn("recipe", F.coalesce("recipe", nothing))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, the id that stays for its text, and the number of equal texts.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``. The largest id of equal texts stays;
    of repeated rows with that id, one stays. A null text counts as empty, and null ids come last (they
    stay only where no other id has the text). An empty table gives an empty result.
    """
    text = text_of(text_column)
    chunk = F.transform(
        F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0)),
        lambda c: F.struct(
            F.unhex(F.sha2(c, 256)).alias("digest"), F.octet_length(c).alias("n_bytes"), F.xxhash64(c).alias("check")
        ),
    )
    entries = numbered(
        docs, F.col(id_column).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), chunk.alias("chunks")
    )
    recipes = chunk_recipes(entries)
    keepers = recipes.join(entries.select("row", "doc_id"), "row").groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size")
    )
    members = recipes.join(keepers, "recipe").select("row", "keeper", "group_size")
    return entries.join(members, "row").select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact copies, all columns kept; see ``copy_groups`` for which row stays.

    Rows that agree in id and text are one document; any one of them stays. Only ids and digests are looked up,
    so texts are moved just for ids that occur more than once with the same text, or where very many rows go.
    """
    key = F.struct(F.col(id_column).alias("doc_id"), F.sha2(text_of(text_column), 256).alias("text_sha256"))
    groups = copy_groups(docs, id_column, text_column).groupBy(F.struct("doc_id", "text_sha256").alias("__key"))
    judged = checkpointed(groups.agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).filter("NOT kept OR rows > 1"))
    few = judged.count() <= BROADCAST_KEYS
    sent = lambda keys: F.broadcast(keys.select("__key")) if few else keys.select("__key")
    marked = docs.withColumn("__key", key)
    single = marked.join(sent(judged), "__key", "left_anti")
    repeated = marked.join(sent(judged.filter("kept")), "__key", "left_semi").dropDuplicates(["__key"])
    return single.unionByName(repeated).select(*docs.columns)


def run_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return copy_groups(read_documents(spark, tables_dir))
