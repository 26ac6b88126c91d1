"""Join, filter and sampling helpers shared by the operators, built only on the DataFrame API."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count_if,
    floor,
    isnull,
    lit,
    log2,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from farelane.session import materialize_with_metrics

# Number of 64-bit blocks (one per row) in the broadcast Bloom filter. It stays selective up to about ten million ids.
SCREEN_ROWS = 1 << 20


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``rows``."""
    existing_columns = {column.lower() for column in rows.columns}
    while name in existing_columns:
        name += "_"
    return name


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite join and sort key for documents. Unlike the id, it is never null and includes a text hash."""
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def screen(
    documents: DataFrame, id_column: str, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches for ``annotations.doc``, without shuffling them.

    The Bloom filter has a fixed size, so with too many ids more false positives reach the downstream exact join.
    """

    def block_index(id_: Column) -> Column:
        return pmod(xxhash64(id_), lit(SCREEN_ROWS))

    def bit_mask(id_: Column) -> Column:
        positions = (
            shiftright(xxhash64(id_), shift).bitwiseAND(63).cast("int")
            for shift in (32, 40, 48)
        )
        return reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
        )

    probe_id = col(id_column)
    build_id = col("doc.id")
    block_column = unique_column_name(documents, "screen_row")
    bits_column = unique_column_name(documents, "screen_bits")
    bloom = annotations.groupBy(block_index(build_id).alias(block_column)).agg(
        bit_or(bit_mask(build_id)).alias(bits_column)
    )
    joined_df = documents.join(
        broadcast(bloom), block_index(probe_id) == col(block_column), "left"
    )
    might_match = (
        col(bits_column).bitwiseAND(bit_mask(probe_id)).eqNullSafe(bit_mask(probe_id))
    )
    return joined_df.filter(might_match).drop(
        block_column, bits_column
    ), joined_df.filter(~might_match).drop(block_column, bits_column)


def join_document_texts(
    annotations: DataFrame,
    documents: DataFrame,
    id_column: str,
    text_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``annotations`` to the ``text`` of the matching documents on the document key ``doc``."""
    candidates, _ = screen(documents, id_column, annotations)
    keyed_df = candidates.select(
        document_key(id_column, text_column).alias("doc"),
        col(text_column).alias("text"),
    )
    return keyed_df.join(annotations, "doc", how)


def attach(
    documents: DataFrame,
    annotations: DataFrame,
    name: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Left join documents to ``annotations`` on the document key ``doc``, adding ``fact`` as the column ``name``."""
    candidates, unmatched_df = screen(documents, id_column, annotations)
    key_column = unique_column_name(documents, f"{name}_key")
    annotations = annotations.select(
        col("doc").alias(key_column), col("fact").alias(name)
    )
    joined_df = candidates.join(
        annotations, document_key(id_column, text_column) == col(key_column), "left"
    ).drop(key_column)
    return joined_df.union(unmatched_df.withColumn(name, lit(None)))


def apply_dedup_decisions(
    documents: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter documents by their ``(doc, kept)`` decisions, deduplicating rows with the same id and text."""
    duplicate_decisions, metrics = materialize_with_metrics(
        decisions.groupBy("doc")
        .agg(bool_or("kept").alias("fact"), F.count("*").alias("rows"))
        .filter(~col("fact") | (col("rows") > 1)),
        "contested-documents",
        repeated=count_if("fact"),
    )
    kept_column = unique_column_name(documents, "kept")
    key_column = unique_column_name(documents, "key")
    flagged_df = attach(
        documents, duplicate_decisions, kept_column, id_column, text_column
    )
    deduplicated_df = flagged_df.filter(isnull(kept_column))
    if metrics["repeated"]:
        duplicates_df = flagged_df.filter(col(kept_column)).withColumn(
            key_column, document_key(id_column, text_column)
        )
        deduplicated_df = deduplicated_df.union(
            duplicates_df.dropDuplicates([key_column]).drop(key_column)
        )
    return deduplicated_df.drop(kept_column)


def top_k_by_weight(rows: DataFrame, weight_column: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the largest positive weights, using a histogram to avoid a global sort."""
    bucket = floor(log2(weight_column) * 16)
    remaining = limit
    for threshold, count in sorted(
        rows.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining -= count
        if remaining < 0:
            return rows.filter(bucket > threshold)
    return rows


def bounded_sample(rows: DataFrame, limit: int, *key_columns: str) -> DataFrame:
    """Sample at most ``limit`` rows with distinct ``key_columns``, selected by a hash of those columns."""
    key_hash = xxhash64(*key_columns)
    distinct_count = rows.agg(approx_count_distinct(key_hash)).first()[0]
    fraction = (2 * limit + 100) / max(distinct_count, 1)
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .dropDuplicates(list(key_columns))
        .orderBy(key_hash)
        .limit(limit)
    )
