"""Convert raw documents to training tokens: filter by language, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
only filter rows. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from farelane.llm.decontamination import drop_contaminated
from farelane.llm.exact_dedup import drop_exact_duplicates
from farelane.llm.language import fit_language_model, filter_by_language
from farelane.llm.near_dedup import drop_near_duplicates
from farelane.llm.queries import load_default_vocabulary, read_table, tokenize_documents
from farelane.session import Scratch, materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents that match no known language.

    If there are no labels to train on, only documents that contain no letters are dropped.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(docs["text"].rlike(r"\p{L}"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return tokenize_documents(docs, load_default_vocabulary())


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = source_df = read_table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in filter_stages:
            previous_df, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                scratch.release(previous_df)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
