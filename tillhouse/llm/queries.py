"""Predefined queries that run each operator with its production settings on a directory of corpus tables.

The classifiers exclude one fold of the documents from training and flag it as ``held_out``, so they can be evaluated
on unseen rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad

from tillhouse.llm import (
    chats,
    embedding_dedup,
    language,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    toxicity,
)
from tillhouse.llm.bpe import Tokenizer
from tillhouse.llm.digests import round_trip
from tillhouse.llm.labelled import in_fold
from tillhouse.llm.tables import read_corpus
from tillhouse.sources.folders import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
SHARD_COUNT = 40
QUERY_STRIDE = 20
NEIGHBOUR_COUNT = 20

# The corpus has sources src0 to src19 but no domains, so this config maps each source to a domain.
MIXTURE_CONFIG = mixing.MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in {
            "web": range(10),
            "news": range(10, 16),
            "books": range(16, 20),
        }.items()
        for source_id in source_ids
    },
    domain_weights={"web": 5, "news": 3, "books": 2},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    source_weights={"src0": 2},
    share=0.8,
    max_epochs=2,
)


def _held_out_for_languages() -> Column:
    return in_fold(1, 3).alias("held_out")


def _held_out_for_labels() -> Column:
    return in_fold(0, 5).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus(spark, data_dir, "labels").filter(~_held_out_for_labels())


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit language prototypes on the training split (two thirds of the documents)."""
    return language.fit_languages(docs.filter(~_held_out_for_languages()))


def tokenize_documents(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Return each row's ``doc_id``, token count, digests of the token ids and decoded text, and optionally the ids."""
    tokens = round_trip(Tokenizer.load(RANK_FILE), "text", with_ids)
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its cosine similarity to that language's prototype."""
    docs = read_corpus(spark, data_dir, "documents")
    predictions = language.identify_languages(docs, language_model(docs))
    return predictions.select("doc_id", _held_out_for_languages(), "lang_pred", "score")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return chats.format_chats(
        chats.turns_to_events(read_corpus(spark, data_dir, "conversations"))
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return the digests of both results."""
    return tokenize_documents(read_corpus(spark, data_dir, "documents"), with_ids=False)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity classifier and return each document's probability of being toxic."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored.select("doc_id", _held_out_for_labels(), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier and return each document's probability of being high quality."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.fit_quality(docs, training_labels(spark, data_dir))
    )
    return scored.select("doc_id", _held_out_for_labels(), "score", "predicted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of every 20th vector."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(
        neighbours.build_index(embeddings), queries, NEIGHBOUR_COUNT
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for each time a document is sampled: its domain, language, source, token count, epoch and draw."""
    sampled = mixing.sample_mixture(
        read_corpus(spark, data_dir, "documents"), MIXTURE_CONFIG
    )
    domain = mixing.lookup_domain(col("source"), MIXTURE_CONFIG)
    tokens = mixing.word_count("text")
    return sampled.select(
        "doc_id",
        domain.alias("domain"),
        "lang",
        "source",
        tokens.alias("n_tokens"),
        "epoch",
        "draw",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards balanced by byte size, with identical texts co-located.

    ``law`` names the balancing metric. ``grown_shard`` is null because only key-based sharding can determine where a
    row would go after adding a shard.
    """
    records = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        sharding.text_digest("text").alias("digest"),
    )
    sharded = sharding.assign_shards(
        materialize(records), SHARD_COUNT, col("digest"), col("size"), col("doc_id")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the representative to keep."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings")
    )
