"""Default settings for the trip jobs. Each can be overridden through job arguments."""

from datetime import datetime

from farelane.periods import RunWindow

TAXI_TYPES = ("yellow", "green")

# Lower bound for full refreshes and backfills.
START_DATE = datetime(2022, 1, 1)

# Default pickup window for the built-in queries over a directory of extracts.
REPORTING_WINDOW = RunWindow(START_DATE, datetime(2022, 5, 1))

# Publication time of the first quarter. Restatements and diffs use the data as of this time as their baseline.
PUBLICATION_TIME = datetime(2022, 4, 1)

# Extraction timestamp that the built-in ingestion queries assign to rows, fixed for reproducibility.
EXTRACTION_TIME = datetime(2022, 7, 1)
