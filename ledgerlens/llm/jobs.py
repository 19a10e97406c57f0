"""The corpus operators over the tables of a folder; every job takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from secrets import token_bytes

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    alignment, hashing, languages, mixing, nearest, packing, pseudonyms, search, secrets, simhash, token_files, toxicity, warc,
)
from ledgerlens.sources.paths import read_table, require_checkpoint_dir


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path not used before in the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens, an end id after each document."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC files and index them from what the files hold."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"))
    return token_files.token_index(spark, path)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials, access keys and long hexadecimal strings in every document."""
    return secrets.secret_report(secrets.find_secrets(read_table(spark, folder, "documents")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most 3 bits."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"), shingle_words=3, radius=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents' sources at weights 3, 1, 2 into one and a half times all words."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products of every 50th embedding with all others, exactly."""
    return nearest.top_k(read_table(spark, folder, "embeddings"), is_query=F.col("vec_id") % 50 == 0, k=5, scale=256)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to compressed web archives and describe the records read back from them."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"), new_folder(spark, "archives"))


@lru_cache(maxsize=1)
def _drawn_key() -> bytes:
    return token_bytes(32)


def pseudonym_key() -> bytes:
    """The key that PSEUDONYM_KEY holds; without it one drawn for this process, so that values are linked within it only."""
    given = os.environ.get("PSEUDONYM_KEY")
    return given.encode()[:64] if given else _drawn_key()


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and the places of these."""
    return pseudonyms.pseudonymise_documents(read_table(spark, folder, "documents"), pseudonym_key())


def held_out() -> Column:
    """The fifth of the documents whose labels are kept for testing, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents that aren't held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out()).select("doc_id", "toxic")
    return toxicity.fit_toxicity(read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; predicted is 1 from a score of 0.5."""
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of one label whose cosine is 0.98 or more."""
    return hashing.near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)


def kept_for_language_test() -> Column:
    """The quarter of the documents whose languages are kept for testing, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model learned from those that aren't kept for testing."""
    documents = read_table(spark, folder, "documents")
    model = languages.fit_languages(documents.filter(~kept_for_language_test()), vocabulary("byte_bpe_multi_50k.tiktoken"))
    predicted = languages.predict_languages(documents, model)
    return predicted.select("doc_id", kept_for_language_test().alias("held_out"), F.col("language").alias("lang_pred"), "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, which shows where a benchmark has leaked into the corpus."""
    return search.search_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), new_folder(spark, "search-index"), k=10)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return alignment.align_tokenizers(
        read_table(spark, folder, "documents"), new_folder(spark, "alignment"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
