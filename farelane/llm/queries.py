"""Predefined queries that run the corpus operators on the ``documents``, ``pages`` and ``benchmark`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from farelane.llm import bpe
from farelane.llm.decontamination import find_contamination
from farelane.llm.exact_dedup import find_exact_duplicates
from farelane.llm.extraction import extract_main_text, fit_extractor, label_by_markup
from farelane.llm.language import fit_language_model, identify_language
from farelane.llm.near_dedup import NearDuplicateConfig, find_near_duplicates
from farelane.llm.passages import remove_repeated_passages
from farelane.llm.pii import find_pii, fit_span_model
from farelane.llm.pii_patterns import CERTAIN_KINDS
from farelane.llm.rows import bounded_sample
from farelane.llm.scoring import fit_corpus_model, score_documents
from farelane.llm.sharding import grouped_sort_key, stored_size, write_shards
from farelane.session import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with per-kind counts and a digest of the spans flagged ``certain``."""
    documents = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("pii_spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(documents, fit_span_model(documents)).select(
        "doc_id",
        *map(count_spans, CERTAIN_KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document, group size and text digest of each document's exact-duplicate group."""
    decisions = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return decisions.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages of 50 or more words, and its text with later occurrences removed."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (col("n_repeated_words") > 0).alias("has_repeat"),
        "n_repeated_words",
        "n_copied_words",
        "repeated_spans",
        "copied_spans",
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDuplicateConfig(similarity=0.85)
    )


def main_texts(
    spark: SparkSession,
    data_dir: str,
    labelled: DataFrame | None = None,
    max_self_labelled: int = 300,
) -> DataFrame:
    """Extract each page's main text, training on any ``labelled`` pages plus a sample labelled from its own markup."""
    pages = read_table(spark, data_dir, "pages")
    train_df = label_by_markup(
        bounded_sample(pages, max_self_labelled, "page_id", "url")
    ).select("html", "main_text")
    model = fit_extractor(
        train_df
        if labelled is None
        else train_df.union(labelled.select(*train_df.columns))
    )
    texts = extract_main_text(pages, model)
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under both models, holding out one of seven folds from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(2, of=7).alias("held_out"), "text"
    )
    model = fit_corpus_model(documents.filter(~col("held_out")))
    train_tokens = lit(model.words.total).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 size-balanced shards with duplicates adjacent, and return a per-document manifest."""
    documents = read_table(spark, data_dir, "documents")
    sharded_df = write_shards(
        documents,
        new_scratch_path(spark, "shards"),
        16,
        key=grouped_sort_key("text", "doc_id"),
    )
    return sharded_df.select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark 10-grams, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    ).drop("token_ids")


def tokenize_documents(documents: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each document's ``token_ids``, with a token count and digests for verification."""
    return bpe.encode_and_decode(documents, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
