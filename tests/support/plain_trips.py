"""Valid trips in pandas and reference algorithms for checks that cannot be expressed in SQL."""

import pandas as pd

from pedalhouse.models.sql import over_trips
from tests.support.comparing import run_sql


def select(sql: str, data_dir: str) -> pd.DataFrame:
    """Run DuckDB SQL over the valid ``trips`` and their derived ``events`` and ``routes``."""
    return run_sql(over_trips(sql), data_dir).to_pandas()


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]
