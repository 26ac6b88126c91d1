"""Exact deduplication with stateful streaming, using only DataFrame functions.

Each document is reduced once to an index record (an *arrival*): its digest, id and source file. A streaming aggregation
over these records keeps one state entry per digest in RocksDB, with no expiry. When a digest repeats, the new texts and
the first text stored under that digest are read from their source files and compared byte by byte.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from farelane.functions import isin_large_list
from farelane.llm.rows import (
    document_key,
    apply_dedup_decisions,
    unique_column_name,
    join_document_texts,
)
from farelane.operators.combine import join_aggregate
from farelane.session import materialized_briefly, new_scratch_path
from farelane.storage.files import FileSystem

_STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one cache across all state stores on an executor, regardless of its partition count.
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "256",
    # Prevent each store from preallocating megabytes of disk while still empty.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    # Batches are large and infrequent, so keeping a store open would waste memory and threads.
    f"{_STATE_STORE}.unloadOnCommit": "true",
}


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, the most common case."""
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """Deduplication index of the ``corpus`` documents added so far, persisted in ``folder``.

    ``digest`` hashes normalized text to bytes. A weak hash function is slower but produces the same duplicate groups.
    """

    corpus: DataFrame
    folder: str
    id_column: str = "doc_id"
    text_column: str = "text"
    digest: Callable[[Column], Column] = sha256
    files_per_batch: int = 10_000

    def add(self, documents: DataFrame) -> None:
        """Index corpus documents from a new batch or from the unprocessed rows of a stream."""
        records = self._arrivals_of(documents)
        path = self._path("arrivals")
        if records.isStreaming:
            writer = records.writeStream.option(
                "checkpointLocation", self._path("progress")
            )
            writer.trigger(availableNow=True).start(path, "parquet").awaitTermination()
        else:
            records.write.parquet(path, mode="append")
        self._update_state()

    def groups(self) -> DataFrame:
        """Return ``(doc, digest, keeper, copies, kept)`` for every indexed row."""
        records = self._read("arrivals", self._arrivals_of(self.corpus))
        state_entries = self._read("hit-entries", _aggregate_digest_state(records))
        latest = state_entries.groupBy("digest").agg(
            F.min("keeper").alias("keeper"), F.max("copies").alias("copies")
        )
        rows = join_aggregate(records.drop("file"), latest, "digest", "left")
        collisions = self._read("collisions", records.select("digest"))
        if not collisions.isEmpty():
            regrouped = self._group_by_text(
                records.join(collisions, "digest", "left_semi")
            )
            rows = rows.join(collisions, "digest", "left_anti").unionByName(regrouped)
        rows = rows.withColumns(
            {"keeper": coalesce("keeper", "doc"), "copies": coalesce("copies", lit(1))}
        )
        return rows.withColumn("kept", col("doc") == col("keeper"))

    def decisions(self) -> DataFrame:
        """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of every indexed row."""
        return self.groups().select(
            col("doc.id").alias(self.id_column),
            col("keeper.id").alias("keep_id"),
            col("copies").alias("group_size"),
            "kept",
            "digest",
        )

    def _arrivals_of(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            self.digest(normalize_whitespace(col(self.text_column))).alias("digest"),
            document_key(self.id_column, self.text_column).alias("doc"),
            _source_file_column(documents).alias("file"),
        )

    def _update_state(self) -> None:
        spark = self.corpus.sparkSession
        reader = spark.readStream.schema(self._arrivals_of(self.corpus).schema)
        records = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self._path("arrivals")
        )
        changes = (
            _aggregate_digest_state(records)
            .filter(col("copies") > 1)
            .unionByName(records, allowMissingColumns=True)
        )
        writer = changes.writeStream.outputMode("update").option(
            "checkpointLocation", self._path("state")
        )
        with _use_rocksdb_state_store(spark):
            query = (
                writer.foreachBatch(self._check_hits).trigger(availableNow=True).start()
            )
        query.awaitTermination()

    def _check_hits(self, changes: DataFrame, _batch_id: int) -> None:
        """Record a micro-batch's repeated digests and hash collisions. Replaying it only appends duplicate rows."""
        with materialized_briefly(changes, "digest-changes", hits=count("copies")) as (
            changes,
            metrics,
        ):
            if not metrics["hits"]:
                return
            state_entries = changes.filter(isnotnull("copies")).drop("doc", "file")
            records = changes.filter(isnull("copies")).join(
                state_entries.select("digest"), "digest", "left_semi"
            )
            hits = records.select("doc", "file").union(
                state_entries.select("first.doc", "first.file")
            )
            with materialized_briefly(
                hits, "digest-hits", files=collect_set("file")
            ) as (hits, metrics):
                text_counts = (
                    self._fetch(hits, metrics["files"])
                    .drop("doc")
                    .distinct()
                    .groupBy("digest")
                    .count()
                )
                text_counts.filter(col("count") > 1).select("digest").write.parquet(
                    self._path("collisions"), "append"
                )
            state_entries.write.parquet(self._path("hit-entries"), "append")

    def _fetch(self, records: DataFrame, files: list[str]) -> DataFrame:
        """Return ``(doc, text, digest)`` for the given index records, scanning only their source files."""
        file_column = unique_column_name(self.corpus, "file")
        pruned = self.corpus.withColumn(
            file_column, _source_file_column(self.corpus)
        ).filter(isin_large_list(file_column, files))
        rows = join_document_texts(
            records, pruned, self.id_column, self.text_column, "left_semi"
        )
        return rows.withColumn("text", normalize_whitespace(col("text"))).withColumn(
            "digest", self.digest(col("text"))
        )

    def _group_by_text(self, records: DataFrame) -> DataFrame:
        texts = self._fetch(records, records.agg(collect_set("file")).first()[0])
        groups = texts.groupBy("text").agg(
            F.min("doc").alias("keeper"), count("*").alias("copies")
        )
        return join_aggregate(texts, groups, "text").drop("text")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _read(self, name: str, template: DataFrame) -> DataFrame:
        spark = self.corpus.sparkSession
        path = self._path(name)
        return (
            spark.read.schema(template.schema).parquet(path)
            if FileSystem(spark, path).exists(path)
            else template.limit(0)
        )


def find_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of every row.

    Texts are compared after collapsing runs of whitespace, and null is treated as empty. Each group keeps its smallest
    id; a null id is kept only if there is no other. Rows with the same id and text all count towards the group size and
    share one decision. See :class:`DigestIndex` for options.
    """
    return _build_digest_index(documents, **options).decisions()


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`find_exact_duplicates`."""
    index = _build_digest_index(documents, **options)
    return apply_dedup_decisions(
        documents, index.groups(), index.id_column, index.text_column
    )


def find_duplicates_incrementally(
    spark: SparkSession, landing_path: str, state_path: str, **options
) -> DataFrame:
    """Like :func:`find_exact_duplicates`, but for a growing Parquet directory. Each call indexes only new files."""
    corpus = spark.read.parquet(landing_path)
    index = DigestIndex(corpus, state_path, **options)
    # By default Spark ignores files more than a week older than the newest one.
    index.add(
        spark.readStream.schema(corpus.schema)
        .option("maxFileAge", "36500d")
        .parquet(landing_path)
    )
    return index.decisions()


def _build_digest_index(documents: DataFrame, **options) -> DigestIndex:
    index = DigestIndex(
        documents, new_scratch_path(documents.sparkSession, "digest-index"), **options
    )
    index.add(documents)
    return index


def _aggregate_digest_state(records: DataFrame) -> DataFrame:
    """Compute, per digest, the document to keep, the row count and the location of the first text seen."""
    return (
        records.withColumn("batch_time", current_timestamp())
        .groupBy("digest")
        .agg(
            F.min("doc").alias("keeper"),
            count("*").alias("copies"),
            F.min(struct("batch_time", "doc", "file")).alias("first"),
        )
    )


def _source_file_column(documents: DataFrame) -> Column:
    """Return each row's source file path. Non-file sources get an empty string and require a full scan."""
    try:
        return documents.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return lit("")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB settings not already set on the session. A streaming query copies them on start."""
    unset_keys = [
        key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
