"""Count rows while they are written, without a second pass."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count


def write_counted(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on ``rows`` and return the row count; retried tasks are counted only once."""
    observation = Observation()
    write(rows.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]
