"""Upsert into a stored table at a cost that scales with the changes rather than the table size."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull, lit, struct, when

from farelane.operators.combine import join_null_safe, union_all
from farelane.session import Scratch
from farelane.sketches.membership import BroadcastBloomFilter
from farelane.storage.table import Table

ConflictResolver = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeResult:
    """Result of a merge, covering the ``partitions`` that the incoming rows belong to.

    ``changes`` holds each written row, with the row it ``replaced`` or null. ``rewritten`` lists the partitions in
    which rows were replaced; the others were only appended to. ``versions_before`` holds the pre-merge versions.
    """

    table: Table
    partitions: list
    changes: DataFrame
    rewritten: set[str]
    versions_before: dict[str, str]


@contextmanager
def merging(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    resolve: ConflictResolver | None = None,
    vanishes: Column | None = None,
    grouped: bool = False,
    one_per_key: bool = False,
) -> Iterator[MergeResult]:
    """Idempotently upsert ``rows`` and yield a :class:`MergeResult` that is valid only inside the ``with`` block.

    ``resolve`` selects one row per key from the existing and incoming rows; without it, ``rows`` must be unique by key
    and overwrites existing rows. If the selected row matches the delete condition ``vanishes``, its key is deleted.
    Key matching is null-safe, and a key must not span partitions.

    Set ``one_per_key`` if ``rows`` is already deduplicated, so it is only resolved against existing rows. Set
    ``grouped`` if it is already clustered by partition, so empty partitions are loaded in one write with no shuffle.
    ``changes`` then reads from those partitions, so consume it before overwriting them.

    Only existing rows whose key is in the batch are ranked. New keys are appended, and a partition is rewritten only
    if one of its rows actually changes. Its unchanged rows are then copied file to file, unless the files are small.
    """
    columns = table.spec.schema.names
    partition_expr = table.spec.partitioning.value()
    rows = rows.select(*columns)
    is_retained = lit(True) if vanishes is None else ~vanishes
    table.finish_rewrites()
    with Scratch(table.spark, "merge") as scratch, ExitStack() as stack:
        incoming_df = (resolve(rows) if resolve and not one_per_key else rows).to(
            table.spec.schema
        )
        if grouped and vanishes is None:
            temp_table, affected_partitions = stack.enter_context(
                table.drafting(incoming_df)
            )
            versions = table.versions(affected_partitions)
            new_partitions = set(temp_table.partitions()) - versions.keys()
            table.adopt(temp_table, new_partitions)
            upserts_df, inserts_df = temp_table.read(versions), table.read(
                new_partitions
            )
        else:
            incoming_df, metrics = scratch.store_measuring(
                incoming_df, touched=collect_set(struct(partition_expr))
            )
            affected_partitions = [row[0] for row in metrics["touched"]]
            versions = table.versions(affected_partitions)
            in_existing_partition = table.partition_name().isin(list(versions))
            upserts_df, inserts_df = incoming_df.filter(
                in_existing_partition
            ), incoming_df.filter(~in_existing_partition)
            if not versions or len(versions) < len(affected_partitions):
                (table.without_shuffle() if grouped else table).append(
                    inserts_df.filter(is_retained)
                )
        changes_df, rewritten_partitions = (
            inserts_df.withColumn("replaced", lit(None).cast(table.spec.schema)),
            set(),
        )
        if versions:
            upsert_changes_df, rewritten_partitions = _upsert(
                table, upserts_df, versions, keys, resolve, is_retained, scratch
            )
            changes_df = changes_df.unionByName(upsert_changes_df)
        yield MergeResult(
            table, affected_partitions, changes_df, rewritten_partitions, versions
        )


def merge(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    resolve: ConflictResolver | None = None,
    **options,
) -> None:
    """Upsert ``rows`` as in :func:`merging`, for callers that don't need the result."""
    with merging(table, rows, keys, resolve, **options):
        pass


def _upsert(
    table: Table,
    incoming_df: DataFrame,
    partitions: Collection[str],
    keys: Sequence[str],
    resolve: ConflictResolver | None,
    is_retained: Column,
    scratch: Scratch,
) -> tuple[DataFrame, set[str]]:
    """Merge rows into non-empty partitions. Return ``changes`` and ``rewritten`` as in :class:`MergeResult`."""
    columns, bloom_filter = table.spec.schema.names, BroadcastBloomFilter.of(
        incoming_df, keys, scratch
    )
    candidates_df = scratch.store(
        bloom_filter.split(table.read(partitions, table.spec.stored_columns))[0]
    )
    resolved_df = incoming_df
    if resolve:
        matched_df = join_null_safe(
            candidates_df.select(*columns), incoming_df.select(*keys), keys, "left_semi"
        )
        resolved_df = resolve(matched_df.union(incoming_df))
    joined_df = join_null_safe(
        resolved_df,
        candidates_df.select(*keys, struct(*columns).alias("replaced")),
        keys,
        "left",
    )
    changes_df, metrics = scratch.store_measuring(
        joined_df.filter(~struct(*columns).eqNullSafe(col("replaced"))),
        changed=collect_set(table.partition_name()),
        rewritten=collect_set(when(isnotnull("replaced"), table.partition_name())),
    )
    rewritten_partitions = set(metrics["rewritten"])
    output_df = changes_df.filter(is_retained).select(*columns)
    if rewritten_partitions:
        replaced_keys_df = (
            changes_df.filter(isnotnull("replaced")).select("replaced.*").select(*keys)
        )
        bloom_filter = bloom_filter.narrowed(replaced_keys_df, scratch)

        def read_unmatched_rows(partition_names: set[str]) -> DataFrame:
            return bloom_filter.split(
                table.read(partition_names, table.spec.stored_columns)
            )[1]

        compact_partitions = table.well_packed(rewritten_partitions)
        unchanged_dfs = [
            join_null_safe(
                bloom_filter.split(candidates_df)[0],
                replaced_keys_df,
                keys,
                "left_anti",
            )
        ]
        if fragmented_partitions := rewritten_partitions - compact_partitions:
            unchanged_dfs.append(read_unmatched_rows(fragmented_partitions))
        table.rewrite(
            union_all([*unchanged_dfs, output_df]),
            rewritten_partitions,
            read_unmatched_rows(compact_partitions) if compact_partitions else None,
        )
    if append_partitions := set(metrics["changed"]) - rewritten_partitions:
        table.append(output_df, append_partitions)
    return changes_df, rewritten_partitions
