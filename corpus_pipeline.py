"""A training corpus from raw documents, in stages.

Each stage takes the documents that the stage before it left and returns those
it leaves, with the columns of ``documents``; the last one packs them into
training sequences.  ``run`` writes every stage's result as Parquet to the
shared checkpoint folder and reads it again, so a later stage never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, mixing, packing, pseudonyms, simhash, toxicity
from ledgerlens.sources.paths import read_table


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own each, and the name of its column.

    Ids may be null or repeated, so decisions on documents are joined back by this number.  The
    documents are written with it, so that every use reads the same numbers.
    """
    name = next(n for k in range(len(docs.columns) + 1) if (n := f"row_{k}") not in docs.columns)
    path = jobs.new_folder(spark, "numbered")
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity model of the folder's labels scores at 0.5 or more."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose fingerprints are linked."""
    rows, number = numbered(spark, docs)
    groups = simhash.simhash_groups(rows, shingle_words=3, radius=3, id_column=number)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise_documents(docs, jobs.pseudonym_key()).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as many times as the mix of sources asks for: not at all, once or twice."""
    rows, number = numbered(spark, docs)
    taken = mixing.mix_sources(rows, id_column=number).filter("copies > 0")
    copies = taken.select(F.col("doc_id").alias(number), F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.join(copies, number).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pseudonyms", hide_personal_data),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    base = jobs.new_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
