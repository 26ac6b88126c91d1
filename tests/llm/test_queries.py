"""Tests for the built-in queries on sample, edge-case and empty tables."""

import hashlib
import html
import os
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, col, concat, lit, median
from tokenizers import Tokenizer

import farelane.llm
from farelane.llm import expected_sql, queries
from tests.compare import assert_matches_sql, duck, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_benchmark, make_documents, prose

ALL_QUERIES = [
    queries.personal_data,
    queries.predicted_languages,
    queries.exact_duplicates,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.main_texts,
    queries.language_model_scores,
    queries.balanced_shards,
    queries.benchmark_contamination,
    queries.token_digests,
]
EDGE_CASE_IDS = [None, *range(len(EDGE_CASE_TEXTS))] * 2


def write_tables(spark, output_dir, docs):
    """Write the input tables, adding a column for each name quoted in the operators' source to expose collisions."""
    source_code = "".join(
        path.read_text() for path in Path(farelane.llm.__file__).parent.glob("*.py")
    )
    extra_columns = {"dotted.name", *re.findall(r'"([a-z_]+)"', source_code)} - {
        "doc_id",
        "text",
        "lang",
        "page_id",
        "url",
        "html",
    }
    docs = docs.withColumns(
        dict.fromkeys(sorted(extra_columns), lit("clash"))
    ).coalesce(2)
    docs.write.parquet(f"{output_dir}/documents.parquet")
    page_columns = {
        "page_id": col("doc_id"),
        "url": col("lang"),
        "html": concat(lit("<article><p>"), "text"),
    }
    docs.withColumns(page_columns).write.parquet(f"{output_dir}/pages.parquet")
    make_benchmark(spark, ["one", None], [None, 1]).withColumn(
        "item", lit(0)
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000)] * 2
    docs = make_documents(
        spark, texts, EDGE_CASE_IDS, lang=["en", None] * (len(texts) // 2)
    )
    return write_tables(spark, tmp_path_factory.mktemp("odd"), docs)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("empty"), make_documents(spark, [], lang=[])
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_returns_one_row_per_edge_case_input(spark, odd_dir, query):
    result = query(spark, odd_dir)
    rows = result.collect()
    assert sorted((row[0] for row in rows), key=str) == sorted(EDGE_CASE_IDS, key=str)
    nullable_columns = {
        "doc_id",
        "page_id",
        "keep_id",
        "component_id",
        "url",
        "text",
        "grown_shard",
    }
    assert not [
        name
        for row in rows
        for name in set(result.columns) - nullable_columns
        if row[name] in (None, "clash")
    ]


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_table_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, expected_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicates, expected_sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_contamination, expected_sql.BENCHMARK_HITS),
    ],
    ids=["equal", "similar", "benchmark"],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_language_predictions_are_accurate_on_held_out_documents(spark, data_dir):
    predicted = queries.predicted_languages(spark, data_dir).filter("held_out")
    labelled = predicted.join(
        queries.read_table(spark, data_dir, "documents").dropna(), "doc_id"
    )
    assert (
        labelled.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.97
    )


def test_context_tree_compresses_held_out_texts(spark, data_dir):
    scores = (
        queries.language_model_scores(spark, data_dir)
        .groupBy("held_out")
        .agg(median("bits_per_byte"))
    )
    (_, train_median), (_, held_out_median) = values(scores)
    assert 1 < train_median < held_out_median < 3


def test_main_texts_match_article_content(spark, data_dir):
    def extract_article_text(markup):
        inner_html = re.search(
            "<article>(.*)</article>", markup or "<article></article>", re.DOTALL
        )[1]
        lines = (
            " ".join(html.unescape(line).split())
            for line in re.split("<[^>]+>", inner_html)
        )
        return "\n".join(filter(None, lines))

    pages = duck(data_dir).sql("SELECT page_id, html FROM pages ORDER BY 1").fetchall()
    actual = values(queries.main_texts(spark, data_dir), "page_id", "text")
    assert actual == [
        (page_id, extract_article_text(markup)) for page_id, markup in pages
    ]


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in (
        duck(data_dir)
        .sql("SELECT doc_id, ifnull(text, '') FROM documents ORDER BY 1")
        .fetchall()
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        parts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
            )
        )
    assert values(queries.token_digests(spark, data_dir)) == expected
