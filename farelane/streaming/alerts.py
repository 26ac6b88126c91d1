"""Data quality and refund alerts over a stream of raw trips. Neither job drops late-arriving rows."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.times import month_start
from farelane.operators.combine import join_null_safe
from farelane.operators.ranking import deduplicate_by_key
from farelane.periods import RunWindow
from farelane.plans.corrections import JOURNEY_KEY
from farelane.plans.staging import is_valid
from farelane.schemas import (
    DATE,
    BOOLEAN,
    INTEGER,
    RAW_TRIP,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    TRIP_DETAILS,
    TRIP_KEY,
    schema,
    drop_fields,
)
from farelane.session import materialized_briefly
from farelane.storage.merge import merge, merging
from farelane.storage.table import Partitioning, WriteDistribution, TableSpec
from farelane.storage.warehouse import BY_PICKUP_DAY, BY_PICKUP_MONTH, Warehouse
from farelane.streaming.common import mark_for_compaction_if_due, start

log = logging.getLogger(__name__)

# An extraction raises an alert when more than one row in this many is invalid.
ROWS_PER_ALLOWED_ERROR = 20
LATE_THRESHOLD = timedelta(days=7)
# A refund matches when it is extracted at most this long before or after its charge.
REFUND_MATCH_WINDOW = timedelta(days=30)

EXTRACTION_QUALITY = TableSpec(
    "quality.extractions",
    schema(
        extracted_at=TIMESTAMP,
        taxi_type=TEXT,
        row_count=INTEGER,
        invalid_rows=INTEGER,
        no_zone_rows=INTEGER,
        late_rows=INTEGER,
        alert=BOOLEAN,
    ),
    Partitioning("extraction_month", DATE, lambda: month_start("extracted_at")),
    WriteDistribution.BY_PARTITION,
)
REFUND_ALERTS = TableSpec(
    "quality.refund_alerts",
    schema(
        pickup_datetime=TIMESTAMP,
        dropoff_datetime=TIMESTAMP,
        pu_location_id=INTEGER,
        do_location_id=INTEGER,
        fare_amount=DOUBLE,
        charge_extracted_at=TIMESTAMP,
        refund_extracted_at=TIMESTAMP,
    ),
    BY_PICKUP_MONTH,
)
_SEEN_FARES = TableSpec(
    "stream_state.charges_and_refunds",
    drop_fields(RAW_TRIP, *TRIP_DETAILS),
    BY_PICKUP_DAY,
    WriteDistribution.BY_SIZE,
)


def compute_extraction_quality(raw: DataFrame) -> DataFrame:
    """Count invalid, missing-zone and late rows per extraction and taxi type, and flag groups that need an alert."""
    counts_df = raw.groupBy("extracted_at", "taxi_type").agg(
        count("*").alias("row_count"),
        count_if(~is_valid()).alias("invalid_rows"),
        count_if(isnull("pu_location_id") | isnull("do_location_id")).alias(
            "no_zone_rows"
        ),
        count_if(
            col("extracted_at") - col("pickup_datetime") > lit(LATE_THRESHOLD)
        ).alias("late_rows"),
    )
    return counts_df.withColumn(
        "alert", col("invalid_rows") * ROWS_PER_ALLOWED_ERROR > col("row_count")
    )


def start_quality_monitor(
    warehouse: Warehouse, raw: DataFrame, *, available_now: bool = False
) -> StreamingQuery:
    """Upsert quality metrics into ``quality.extractions``, and log a warning for each batch that has an alert.

    An extraction may span any number of batches. The state is one row per extraction and taxi type.
    """

    def get_latest_counts(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            df, ["extracted_at", "taxi_type"], [desc("row_count")]
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_briefly(
            batch_df, "extraction-quality", alerts=count_if("alert")
        ) as (counts_df, metrics):
            merge(
                warehouse[EXTRACTION_QUALITY],
                counts_df,
                ["extracted_at", "taxi_type"],
                get_latest_counts,
            )
        if metrics["alerts"]:
            log.warning(
                "batch %d has %d alerts; see %s",
                batch_id,
                metrics["alerts"],
                EXTRACTION_QUALITY.name,
            )

    writer = (
        compute_extraction_quality(raw)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(writer, warehouse, "quality_monitor", available_now)


def match_refunds(fares_df: DataFrame) -> DataFrame:
    """Join charges to refunds within the match window. Input must be unique by trip key and extraction time."""
    fare = col("fare_amount")
    charges_df = fares_df.filter(fare > 0).withColumnRenamed(
        "extracted_at", "charge_extracted_at"
    )
    refunds_df = fares_df.filter(fare < 0).withColumnRenamed(
        "extracted_at", "refund_extracted_at"
    )
    pairs_df = join_null_safe(
        charges_df, refunds_df.withColumn("fare_amount", -fare), TRIP_KEY
    )
    return pairs_df.filter(
        F.abs(col("refund_extracted_at") - col("charge_extracted_at"))
        <= lit(REFUND_MATCH_WINDOW)
    )


def start_refund_alerts(
    warehouse: Warehouse,
    raw: DataFrame,
    window: RunWindow,
    *,
    available_now: bool = False
) -> StreamingQuery:
    """Append each charge-refund pair to ``quality.refund_alerts`` exactly once, regardless of arrival order.

    Rows are deduplicated before the join, so repeated records from a stuck meter cannot cause a join explosion.
    """
    fare = col("fare_amount")
    state_table = warehouse[_SEEN_FARES]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with merging(
            state_table, batch_df.distinct(), batch_df.columns
        ) as merge_result:
            days = mark_for_compaction_if_due(merge_result, batch_id).partitions
        candidates_df = join_null_safe(
            state_table.read(days),
            batch_df.select(*JOURNEY_KEY).distinct(),
            JOURNEY_KEY,
            "left_semi",
        )
        merge(
            warehouse[REFUND_ALERTS],
            match_refunds(candidates_df),
            REFUND_ALERTS.schema.names,
        )

    fares_df = raw.filter(
        window.contains("pickup_datetime") & ((is_valid() & (fare > 0)) | (fare < 0))
    )
    writer = fares_df.select(*_SEEN_FARES.schema.names).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, warehouse, "refund_alerts", available_now)
