"""Fan out rows across a list of settings, such as bidder configurations or experiments."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, lit, pmod, struct, xxhash64

# Approximate number of settings a task holds in memory per pass.
SETTINGS_PER_PASS = 2_000


def explode_settings(rows: DataFrame, settings_df: DataFrame, id_col: str) -> DataFrame:
    """Return the cross product of the rows and the settings.

    The settings are sent to tasks as a single array and exploded during the scan, so a downstream aggregation
    shuffles only partial sums. The settings are counted first so that a long list can be split into several passes.
    """
    num_passes = max(math.ceil(settings_df.count() / SETTINGS_PER_PASS), 1)

    def explode_batch(pass_index: int) -> DataFrame:
        batch_df = settings_df.where(
            pmod(xxhash64(id_col), lit(num_passes)) == pass_index
        )
        return rows.select(
            "*", inline(batch_df.agg(collect_list(struct("*"))).scalar())
        )

    return reduce(DataFrame.unionByName, map(explode_batch, range(num_passes)))
