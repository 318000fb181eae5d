"""Each operator applied to the whole table it is meant for.

A query takes the session and a table folder. It derives plain digest columns
from the operator's texts, spans and files, so that results are easy to compare.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinekpi.llm import alignment, archives, bpe, collocations, contamination, credentials, fingerprints, language
from cinekpi.llm import near_duplicates as similar, pieces, repeats, suffix_tree, url_filter
from cinekpi.session import shared_dir
from cinekpi.sources.tables import read_table

#: Vocabulary files, in the folder that ``TOKENIZER_DIR`` names.
BYTE_VOCABULARY = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: Tokens that fit the window of the model that a document is counted for.
TOKEN_LIMIT = 4096

#: Phrases reported for each language.
MOST_PHRASES = 2000

#: The site list that URL verdicts start from.
SITE_RULES = [
    url_filter.Rule(url_filter.ALLOW, "com", "/"),
    url_filter.Rule(url_filter.BLOCK, "example.com", "/en/"),
    url_filter.Rule(url_filter.ALLOW, "www.example.com", "/en/"),
    url_filter.Rule(url_filter.BLOCK, "net", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "net", "/fr/"),
]


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: the third of ``folds`` by id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests."""
    encode, decode = bpe.codec_functions(spark, vocabulary(BYTE_VOCABULARY))
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    folder = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    index = archives.write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = archives.read_records(index, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove what earlier documents hold: sizes, and a digest of what is left."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group every document with its near copies and keep one of each group."""
    return similar.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they hold."""
    return contamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare neighbours."""
    compared = fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))
    columns = ("fingerprint", "edited_fingerprint", "near_edited", "near_next")
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter is held out from training."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4))
    known = language.labelled_texts(docs.where("not held_out"))
    model = language.learn_languages(known, language.read_pieces(vocabulary(LANGUAGE_VOCABULARY)))
    predicted = docs.select("doc_id", "held_out", language.language_of(docs, model)(F.col("text")).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), F.col("p.score").alias("score"))


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a seventh is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    scored = suffix_tree.score_texts(docs, "doc_id", "text", ~held_out(F.col("doc_id"), 7))
    return scored.select("doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), *scored.columns[1:])


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find credentials in every document: counts by pattern, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = credentials.learn_formats(credentials.labelled_tokens(docs))
    found = docs.select("doc_id", credentials.span_finder(docs, model)("text").alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("found", lambda s: s.kind != credentials.LEARNED)
    return found.select(
        "doc_id",
        of_kind(credentials.ASSIGN).alias("n_assign"),
        of_kind(credentials.ACCESS).alias("n_access"),
        of_kind(credentials.HEX).alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: site rules first, then the filter."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    ruled = url_filter.apply_rules(pages, SITE_RULES)
    model = url_filter.learn_urls(url_filter.labelled_urls(ruled))
    blocked = url_filter.block_chance(pages, model)("host", "path") >= 0.5
    learned = F.when(blocked, url_filter.BLOCK).otherwise(url_filter.ALLOW)
    return ruled.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of two vocabularies in every document."""
    files = vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_VOCABULARY)
    return alignment.align_documents(read_table(spark, tables_dir, "documents"), "doc_id", "text", *files)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens, and mark those that exceed a model's window."""
    count = pieces.token_counter(spark, vocabulary(PIECE_VOCABULARY))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", count(F.col("text")).alias("n_tokens"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", size, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    found = collocations.find_collocations(read_table(spark, tables_dir, "documents"), "text", "lang")
    return collocations.rank_collocations(found, MOST_PHRASES).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
