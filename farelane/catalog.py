"""Registry of user-facing tables and built-in queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from farelane.analytics import queries as analytics
from farelane.graph import queries as graph
from farelane.models import queries as models
from farelane.plans import queries as plans
from farelane.plans.backfill import BACKFILL_PROGRESS
from farelane.plans.corrections import CURRENT_TRIPS
from farelane.plans.ingest import BAD_VALUES, INGESTED_FILES, SALVAGED_TRIPS
from farelane.plans.players import CURRENT_PLAYERS, REJECTED_PROFILES
from farelane.quality import queries as quality
from farelane.quality.quarantine import FAILED_TRIPS, PUBLISHED_TRIPS, REJECTED_TRIPS
from farelane.sketches import queries as sketches
from farelane.sketches.cardinality import DAILY_SKETCHES, SKETCHED_BATCHES
from farelane.storage.sql import QUERYABLE_TABLES
from farelane.streaming.alerts import EXTRACTION_QUALITY, REFUND_ALERTS
from farelane.streaming.demand import BOROUGH_DEMAND, BUSY_PERIODS
from farelane.streaming.files import STREAMED_TRIPS
from farelane.streaming.players import CURRENT_NAME_COUNTS, STREAM_REJECTS

TABLES = (
    *QUERYABLE_TABLES,
    SALVAGED_TRIPS,
    STREAMED_TRIPS,
    CURRENT_TRIPS,
    PUBLISHED_TRIPS,
    BOROUGH_DEMAND,
    BUSY_PERIODS,
    CURRENT_PLAYERS,
    CURRENT_NAME_COUNTS,
    BAD_VALUES,
    EXTRACTION_QUALITY,
    REFUND_ALERTS,
    REJECTED_TRIPS,
    FAILED_TRIPS,
    REJECTED_PROFILES,
    STREAM_REJECTS,
    DAILY_SKETCHES,
    SKETCHED_BATCHES,
    BACKFILL_PROGRESS,
    INGESTED_FILES,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(plans, quality, analytics, graph, sketches, models)
