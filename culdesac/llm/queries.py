"""Jobs of ``(spark, folder)`` that run each corpus operator over the whole documents table."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from culdesac.llm import clustering, exact_dedup, language, mixing, packing, quality, repeats, sharding, simhash, token_files, weighted_sampling
from culdesac.llm.common import documents, new_folder, text_or_empty
from culdesac.llm.tokens import TokenizerFile

SHARDS = 40
#: Relative weights in the mix: kinds of text first, then languages; sources weigh the same.
MIX = {("prose",): 9, ("listing",): 1} | {(kind, lang): w for kind in ("prose", "listing") for lang, w in {"en": 5, "fr": 2, "de": 2, "es": 1}.items()}


def fold(n: int) -> Column:
    """Which of ``n`` parts a document belongs to, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def kind(docs: DataFrame) -> Column:
    """The domain of a text: listings have cells between bars, all else is prose."""
    return F.when(F.contains(text_or_empty(docs), F.lit(" | ")), "listing").otherwise("prose")


def quality_network(spark: SparkSession, docs: DataFrame, folder: str) -> quality.Network:
    """A network that learned from four fifths of the labelled documents."""
    return quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"), fold(5) != 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, and whether it was held out from learning."""
    docs = documents(spark, folder)
    scored = quality.score(docs, quality_network(spark, docs, folder), ["doc_id"])
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into shards whose row counts differ by one at most."""
    placed = sharding.shuffle_into_shards(documents(spark, folder), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix(docs: DataFrame) -> DataFrame:
    """Copies of each document for a corpus of the same size with the weights of ``MIX``."""
    return mixing.mix(docs, {"domain": kind(docs), "lang": docs["lang"], "source": docs["source"]}, MIX, hand_on=True)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that kinds, languages and sources have their shares."""
    return mix(documents(spark, folder))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then list what the files hold."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(documents(spark, folder), TokenizerFile.named("byte_bpe_50k.json"), 2, path)
    return token_files.token_index(token_files.read_token_files(spark, path))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups they form at three differing bits."""
    return simhash.near_duplicates(documents(spark, folder), shingle=3, distance=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A place for each document in training sequences of 4096 tokens."""
    return packing.pack(documents(spark, folder), TokenizerFile.named("word_bpe_49k.json"), end_id=1, capacity=4096)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from a model that learned from two thirds of them."""
    docs = documents(spark, folder)
    found = language.identify(docs, language.learn(docs, fold(3) != 1), ["doc_id"])
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "sure")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted fingerprints of all texts, compared with an edited copy and with the next text."""
    return weighted_sampling.neighbour_fingerprints(documents(spark, folder))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur again."""
    left = repeats.remove_repeats(documents(spark, folder), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids for each embedding, after five rounds."""
    found = clustering.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding", clusters=40, rounds=5, seed=2)
    hashed = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", hashed.alias("centroid_sha256"))
