"""Training corpus pipeline: documents in, packed token sequences out.

Each stage takes what the one before kept.  All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import save
from martkit.llm.packing import pack_documents, tokenizer_file
from martkit.llm.personal_data import mask_personal_data
from martkit.llm.quality_rules import quality_rules
from martkit.llm.repeated_passages import remove_repeated_passages
from martkit.llm.simhash import simhash_dedup

PASSAGE_BYTES = 240  # what just over 50 words take if they are short: under four letters and a blank each


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a source that nearly always does."""
    return quality_rules(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once; a document of which nothing remains goes.

    A cut may fall inside a character; what is left of it becomes a replacement mark.
    """
    cut = remove_repeated_passages(docs, length=PASSAGE_BYTES).where(F.col("removed").isNull() | (F.octet_length("kept") > 0))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    return _measured(cut.select(*(text.alias(name) if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns)))


def mask_personal_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _measured(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences: the ids of every piece, their CRC-32 and their place."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).withColumn("ids_crc32", F.crc32("ids"))


def _measured(docs: DataFrame) -> DataFrame:
    """The same documents with the length of their text as it is now."""
    return docs.withColumns({"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {})


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
