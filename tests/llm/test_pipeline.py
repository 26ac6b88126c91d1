import hashlib

import corpus_pipeline
from tests.compare import values
from tests.llm.corpus import make_documents, prose
from tests.llm.test_queries import write_tables


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    first_text = prose(1, 200)
    second_text = prose(2, 200)
    rows = [
        (1, first_text),
        (1, first_text),
        (2, second_text),
        (3, None),
        (4, "123 !!!"),
        (5, first_text.replace(" ", "\n")),
        (6, f"{second_text} tail"),
        (7, f"{prose(3, 50)} One, {prose(4, 50)}"),
        (None, prose(5, 30_000)),
    ]
    ids, texts = zip(*rows)
    corpus_dir = write_tables(
        spark, tmp_path, make_documents(spark, texts, ids, lang=["en"] * 8 + [None])
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = {}
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = stage(spark, docs, corpus_dir)
        assert result.dtypes == docs.dtypes
        result.write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        ids_by_stage[name] = values(docs, "doc_id")
    assert ids_by_stage == {
        "language_id": [1, 1, 2, 5, 6, 7, None],
        "exact_dedup": [1, 2, 6, 7, None],
        "near_dedup": [1, 2, 7, None],
        "decontaminate": [1, 2, None],
    }
    digests = [
        (doc_id, hashlib.sha256(dict(rows)[doc_id].encode()).hexdigest())
        for doc_id in (1, 2, None)
    ]
    assert (
        values(tokenize(spark, docs, corpus_dir), "doc_id", "decoded_sha256") == digests
    )
    assert (
        values(corpus_pipeline.run(spark, corpus_dir), "doc_id", "decoded_sha256")
        == digests
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, make_documents(spark, [], lang=[]))
        ).collect()
        == []
    )


def test_language_id_without_labels_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, ["é", "12", None], lang=[None] * 3)
    assert values(corpus_pipeline.language_id(spark, docs, ""), "text") == ["é"]
