"""Running count per key as a retract changelog, on a stream.

Keyed state holds the count emitted so far.  A micro-batch with ``n`` new
rows for a key whose count was ``c`` emits, for each ``k`` in ``c+1..c+n``,
``(false, key, k - 1)`` to withdraw the previous count (when ``k > 1``) and
then ``(true, key, k)``; ``change_seq`` orders one key's changes across
batches.  The changes of a batch are built as arrays, one pass per key, so
no Python runs per row.  The rows equal
:func:`eventide.plans.sensors.count_changelog` over the same input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = "count long"


def _update(key_name: str, name: str):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n = sum(len(b) for b in batches)
        before = state.get[0] if state.exists else 0
        state.update((before + n,))
        k = np.arange(before + 1, before + n + 1, dtype="int64")
        adds = pd.DataFrame({"is_add": True, key_name: key[0], name: k, "change_seq": 2 * k - 1})
        drops = pd.DataFrame({"is_add": False, key_name: key[0], name: k - 1, "change_seq": 2 * k - 2})
        drops = drops[drops[name] > 0]
        yield pd.concat([drops, adds], ignore_index=True).sort_values("change_seq", kind="stable")

    return update


def count_changelog_stream(rows: DataFrame, key: str, name: str = "nums") -> DataFrame:
    """Retract changelog of the running row count per ``key`` (``append`` output)."""
    key_type = rows.schema[key].dataType.simpleString()
    schema = f"is_add boolean, {key} {key_type}, {name} long, change_seq long"
    return rows.select(key).where(rows[key].isNotNull()).groupBy(key).applyInPandasWithState(
        _update(key, name), schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
