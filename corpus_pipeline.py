"""From raw documents to a token file: the corpus pipeline in stages.

Each stage takes the documents that the stage before kept, and all but the last return documents
again. What a stage returns is written and read back before the next one starts, so a lost
executor costs no more than its own stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.contamination import find_benchmark_passages
from gridcast.llm.language import UNDETERMINED, fit_languages, language_of
from gridcast.llm.mixing import ORDER, mixed_documents
from gridcast.llm.near_copies import near_copies
from gridcast.llm.storage import stored, table
from gridcast.llm.token_file import token_index


def label_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, for want of text or letters, and label the
    others with the language found."""
    found = docs.withColumn("_language", language_of(spark, fit_languages(docs)))
    return found.where(F.col("_language.lang_pred") != UNDETERMINED).withColumn("lang", F.col("_language.lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id. A document
    without an id goes by a negative number made from its text."""
    named = docs.withColumn("_name", F.coalesce(F.col("doc_id"), -F.shiftrightunsigned(F.xxhash64("text"), 1) - 1))
    groups = near_copies(named.select(F.col("_name").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_name")).distinct()
    return named.join(first, "_name", "left_semi").dropDuplicates(["_name"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), column="_leaks")
    return found.where(F.size("_leaks.spans") == 0).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the sources' shares of all words follow their weights. A document
    drawn twice is there twice. The shard and rank of each draw give its place in the mix."""
    return mixed_documents(docs)


def write_token_file(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix, in its own order, into a token file and list its documents as read back from the file."""
    return token_index(spark, docs, order=ORDER)


STAGES = [
    ("language", label_language),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token file", write_token_file),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
