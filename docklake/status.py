"""Observation status values and filters. Historical rows are OPEN or CLOSED; live rows have a null status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN = "OPEN"
CLOSED = "CLOSED"
# The equivalent of OPEN in events and the external dataset.
OPERATIVE = "OPERATIVE"


def filter_by_status(observations: DataFrame, status: str = OPEN) -> DataFrame:
    """Filter by status and drop the column. On the curated table this reads only the matching partition."""
    return observations.filter(F.col("status") == status).drop("status")


def exclude_closed(observations: DataFrame) -> DataFrame:
    """Return open historical rows and all live rows."""
    return observations.filter((F.col("status") == OPEN) | F.col("status").isNull())
