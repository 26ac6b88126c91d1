"""Remove or mask text spans detected by an operator."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, when

from farelane.llm.arrays import to_struct_array
from farelane.llm.batches import with_udf_columns
from farelane.llm.rows import unique_column_name
from farelane.llm.texts import TextBatch


def replace_spans(
    documents: DataFrame,
    spans_column: str,
    template: str = "",
    text_column: str = "text",
) -> DataFrame:
    """Replace each ``(start, end)`` code point span with ``template``, formatted with the span's fields.

    Overlapping spans are merged into one replacement. Texts without spans, including nulls, are left unchanged.
    """
    replaced_column = unique_column_name(documents, "edited")

    def replace_batch(texts: TextBatch, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.strings(), spans.to_pylist())
        results = [
            _replace_text_spans(text, text_spans, template) if text_spans else None
            for text, text_spans in pairs
        ]
        return to_struct_array(**{replaced_column: pa.array(results, pa.string())})

    text_to_edit = when(size(spans_column) > 0, col(text_column))
    replaced_df = with_udf_columns(
        documents,
        replace_batch,
        f"{replaced_column} string",
        text_to_edit,
        spans_column,
    )
    return replaced_df.withColumn(
        text_column, coalesce(replaced_column, text_column)
    ).drop(replaced_column)


def _replace_text_spans(text: str, spans: list[dict], template: str) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], template.format(**span)
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
