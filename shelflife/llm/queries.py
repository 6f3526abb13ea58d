"""Corpus preparation jobs taking (spark, folder): read the tables, run one operator over all rows.

The folder holds documents, labels, benchmark, pages and embeddings as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.contamination import mark_contamination
from shelflife.llm.language import language_profiles, predict_language
from shelflife.llm.near_duplicates import near_duplicate_groups
from shelflife.llm.packing import pack_documents
from shelflife.llm.personal_data import KINDS, find_personal_data
from shelflife.llm.sharding import balanced_shards
from shelflife.llm.subwords import token_count, tokenizer_file
from shelflife.llm.token_counts import merged_token_count
from shelflife.llm.token_files import document_tokens, write_token_files
from shelflife.llm.toxicity import train_toxicity
from shelflife.llm.url_filter import judge_urls
from shelflife.llm.vector_search import top_inner_products
from shelflife.session import new_run_dir

SHINGLE_WORDS, MAX_BITS = 4, 4
END_OF_TEXT = 2
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
CONTAMINATED_SHARE = 20  # a document is contaminated if one in so many of its words is hit
TOXIC_FROM = 0.7
TOKEN_LIMIT = 512
ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by their id's checksum, that models don't learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def is_contaminated(contamination: Column) -> Column:
    return (contamination["n_hit"] > 0) & (CONTAMINATED_SHARE * contamination["n_hit"] >= contamination["n_words"])


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into wavelet-matrix files, read them back and return a checksum of each document's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_file(), END_OF_TEXT)
    return document_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by n-gram profiles learned from the documents that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), profiles).alias("p")
                       ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed and mined rules."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS).select("page_id", "host", "path", "rule", "verdict")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: confirmed spans counted by kind and digested, and all spans listed."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    confirmed = F.filter("personal_data", lambda s: s["confirmed"])
    return found.select("doc_id", *[_count_kind(confirmed, k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(_listed(confirmed), 256).alias("base_sha256"), _listed(F.col("personal_data")).alias("spans"))


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = mark_contamination(docs, _table(spark, folder, "benchmark")).withColumn("c", F.col("contamination"))
    return found.select("doc_id", "c.n_words", "c.n_hit", F.size("c.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("c.items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("c")).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    return top_inner_products(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20, scale=64)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens, each document closed by an end token, packed into training sequences."""
    docs = _table(spark, folder, "documents")
    return pack_documents(docs.select("doc_id", (token_count(F.col("text"), tokenizer_file()) + 1).alias("n_tokens")),
                          SEQUENCE_LENGTHS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    placed = balanced_shards(_table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, learned from the labelled documents that aren't held out."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs, known)
    return model.score(docs, as_col="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds the token limit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       merged_token_count(F.col("text"), tokenizer_file()).alias("n_tokens")
                       ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
