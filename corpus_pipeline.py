"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on all that the stage before kept. Stages are written as
Parquet to the shared work folder and read again, so a lost executor never
costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.contamination import mark_contamination
from shelflife.llm.language import UNDETERMINED, language_profiles, predict_language
from shelflife.llm.near_duplicates import near_duplicate_groups
from shelflife.llm.packing import pack_documents
from shelflife.llm.personal_data import find_personal_data, redact
from shelflife.llm.queries import MAX_BITS, SEQUENCE_LENGTHS, SHINGLE_WORDS, is_contaminated
from shelflife.llm.subwords import token_count, tokenizer_file
from shelflife.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; correct lang to the recognised one.

    Profiles are learned from the documents' own lang values. Without any,
    nothing can be recognised and all documents stay as they are.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs
    return (docs.withColumn("_found", predict_language(F.col("text"), profiles)["lang"]).where(F.col("_found") != UNDETERMINED)
            .withColumn("lang", F.col("_found")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id.

    Rows are told apart by a key of their own in a written table, so that rows
    that share an id or have none are judged by their texts like any other.
    """
    path = f"{new_run_dir(spark, 'keyed-documents')}/rows"
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    keyed = spark.read.parquet(path)
    texts = keyed.select(F.struct("doc.doc_id", "row").alias("id"), F.col("doc.text").alias("text"))
    groups = near_duplicate_groups(texts, SHINGLE_WORDS, MAX_BITS, id_col="id")
    dropped = groups.where("component_id != id").select("id.row")
    return keyed.join(dropped, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    marked = mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), as_col="_contamination")
    return marked.where(~is_contaminated(F.col("_contamination"))).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and count the characters anew."""
    found = find_personal_data(docs, as_col="_personal_data")
    text = F.when(F.size("_personal_data") > 0, redact(F.col("text"), F.col("_personal_data"))).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn(
        "n_chars", F.when(F.size("_personal_data") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens, and an end token each, in training sequences."""
    lengths = docs.select("doc_id", (token_count(F.col("text"), tokenizer_file()) + 1).alias("n_tokens"))
    return pack_documents(lengths, SEQUENCE_LENGTHS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of the folder and return the packed sequences."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
