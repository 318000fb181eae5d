"""From raw documents to token ids for language-model training.

Each stage takes the session, the documents that the stage before it kept, and
the table folder. It works on all of them and returns a DataFrame. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinekpi.llm import bpe, contamination, credentials, language, near_duplicates, queries
from cinekpi.session import shared_dir, store
from cinekpi.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a learned language explains, and name it in ``lang``.

    Texts without letters, letter junk and languages without labelled texts go. All
    labelled texts are learned, and all show how likely ordinary texts are, each once.
    Without any label, all texts with a letter stay as they are.
    """
    model = language.learn_languages(language.labelled_texts(docs), language.read_pieces(queries.vocabulary(queries.LANGUAGE_VOCABULARY)))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = store(docs.withColumn("_found", language.language_of(docs, model)(F.col("text"))))
    labelled = predicted.where(F.col("lang").isNotNull()).select(F.xxhash64("text"), F.col("_found").alias("p"))
    explained = language.explained(labelled.distinct())
    return predicted.where(explained(F.col("_found"))).withColumn("lang", F.col("_found.language")).drop("_found")


def _row_key() -> Column:
    """Tells documents apart whose ids are null or repeated; known ids sort first."""
    return F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of nearly equal documents, keep the one with the smallest id.

    Of rows that repeat both id and text one stays.
    """
    keyed = docs.withColumn("_row", _row_key())
    kept = near_duplicates.near_duplicate_groups(keyed, "_row").where("kept").select(F.col("doc_id").alias("_row"))
    return keyed.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, and no others with their id."""
    keyed = docs.withColumn("_row", _row_key())
    texts = keyed.select(F.col("_row").alias("doc_id"), "text")
    held = contamination.contaminated(texts, read_table(spark, tables_dir, "benchmark"))
    return keyed.join(held.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    model = credentials.learn_formats(credentials.labelled_tokens(docs))
    spans = credentials.span_finder(docs, model)("text")
    clean = docs.withColumn("text", credentials.redactor()(F.col("text"), spans))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as the trainer reads them."""
    encode, _ = bpe.codec_functions(spark, queries.vocabulary(queries.BYTE_VOCABULARY))
    encoded = docs.select("doc_id", "lang", "source", encode("text").alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_passages", drop_benchmark_passages),
    ("credentials", redact_credentials),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
