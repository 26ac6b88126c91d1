import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import greatest, lit, unhex

from farelane.llm import batches, rows
from farelane.llm.arrays import KeyIndex, to_struct_array
from farelane.llm.optimize import minimise
from farelane.llm.spans import replace_spans
from tests.compare import values
from tests.llm.corpus import make_text_batch, make_documents

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\0é🙂", max_size=90) | st.text(max_size=20), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_and_hashes_are_consistent_with_bytes_split(texts):
    expected = [(text or "").encode().split() for text in texts]
    flattened = [word for doc_words in expected for word in doc_words]
    words = make_text_batch(texts).words()
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.spaced.to_arrow().to_pylist() == [word + b" " for word in flattened]
    hashes = words.hashes().tolist()
    assert len(set(zip(flattened, hashes))) == len(set(flattened)) == len(set(hashes))


def test_phrase_hash_is_position_independent():
    words = make_text_batch(["a b c", "z z a  b\nc", "c b a"]).words()
    original_hash, _, _, shifted_hash, reversed_hash = words.phrase_hashes(
        words.windows(3), 3
    )
    assert original_hash == shifted_hash != reversed_hash


def test_key_index_finds_all_entries_for_duplicate_key():
    query_indices, entry_indices = KeyIndex(np.array([-4, 7, 7, 9])).find_all(
        np.array([9, 8, 7])
    )
    assert list(zip(query_indices, entry_indices)) == [(0, 3), (2, 1), (2, 2)]


def test_minimise_solves_ill_conditioned_quadratic():
    scales = np.array([1, 30, 1000])
    optimum = np.array([3, -2, 0.5])
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(3),
        tolerance=1e-12,
    )
    np.testing.assert_allclose(solution, optimum, atol=1e-4)


def test_saturated_prefilter_does_not_change_join_result(spark, monkeypatch):
    docs_df = make_documents(spark, map(str, range(400)))
    annotations_df = docs_df.filter("doc_id < 200").select(
        rows.document_key("doc_id", "text").alias("doc"), lit(1).alias("fact")
    )
    assert rows.screen(docs_df, "doc_id", annotations_df)[0].count() == 200
    monkeypatch.setattr(rows, "SCREEN_ROWS", 1)
    assert rows.screen(docs_df, "doc_id", annotations_df)[0].count() == 400
    joined_df = rows.attach(docs_df, annotations_df, "found", "doc_id", "text")
    assert values(joined_df, "doc_id", "found") == [
        (doc_id, 1 if doc_id < 200 else None) for doc_id in range(400)
    ]


def test_top_k_and_bounded_sample_respect_size_limits(spark):
    weights_df = spark.range(1, 5001)
    top_ids = values(rows.top_k_by_weight(weights_df, "id", 1000))
    assert 800 < len(top_ids) <= 1000 and top_ids == list(range(top_ids[0], 5001))
    assert rows.top_k_by_weight(weights_df, "id", 5000).count() == 5000
    skewed_df = weights_df.select(greatest("id", lit(2000)).alias("id"))
    sample = values(rows.bounded_sample(skewed_df, 50, "id"))
    assert len(set(sample)) == 50 and sample == values(
        rows.bounded_sample(skewed_df.repartition(7), 50, "id")
    )


def test_udf_receives_invalid_utf8_as_replacement_characters(spark):
    # The byte sequence is intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    result_df = batches.with_udf_columns(
        invalid_df,
        lambda texts: to_struct_array(seen=texts.strings()),
        "seen string",
        "text",
    )
    assert values(result_df, "seen") == ["a�b"]


def test_overlapping_spans_are_replaced_once(spark):
    data = [("é0123456", [(5, 7), (1, 3), (2, 4)]), (None, []), ("kept", None)]
    spans_df = spark.createDataFrame(
        data, "text string, spans array<struct<start: long, end: long>>"
    )
    assert values(replace_spans(spans_df, "spans", "#"), "text") == [
        "kept",
        "é#3#6",
        None,
    ]
