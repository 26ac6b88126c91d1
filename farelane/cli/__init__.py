"""The ``farelane`` CLI. Exits with status 1 if a data quality check fails and 2 on any other error."""

import logging
import traceback
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from farelane.cli.arguments import build_parser
from farelane.cli.commands import execute
from farelane.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelane").setLevel(logging.INFO)
    # Use an in-memory catalog so names registered for SQL queries cannot overwrite entries in a shared metastore.
    spark_conf = {"spark.sql.catalogImplementation": "in-memory"}
    if "warehouse" in options:
        spark_conf["spark.sql.warehouse.dir"] = f"{options.warehouse}/_catalog"
    try:
        return 0 if execute(build_session(options.master, spark_conf), options) else 1
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"farelane: {str(error).strip().splitlines()[0]}\n")
    except Exception:
        # An uncaught exception would exit with 1, which a scheduler could not distinguish from a failed check.
        parser.exit(2, traceback.format_exc())
