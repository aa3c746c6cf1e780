"""After every token occurrence, the updated total for that token, on a stream.

Lines are tokenised in place; keyed state per word holds its count so far.
A micro-batch's occurrences of a word are numbered on from that count in
``(file_name, line_no, position)`` order, as arrays, so no Python runs per
row.  When files arrive in name and line order this equals
:func:`eventide.plans.text.running_word_counts`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.plans.text import tokenize_lines

OUTPUT_SCHEMA = "file_name string, line_no int, position int, word string, total long"
STATE_SCHEMA = "count long"


def _number(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["file_name", "line_no", "position"], kind="stable")
    before = state.get[0] if state.exists else 0
    n = len(rows)
    state.update((before + n,))
    yield pd.DataFrame({
        "file_name": rows["file_name"].to_numpy(),
        "line_no": rows["line_no"].to_numpy(),
        "position": rows["position"].to_numpy(),
        "word": key[0],
        "total": np.arange(before + 1, before + n + 1, dtype="int64"),
    })


def word_totals_stream(lines: DataFrame) -> DataFrame:
    """Running occurrence count per word from a stream of text lines (``append`` output)."""
    tokens = tokenize_lines(lines).withColumnRenamed("token", "word")
    return tokens.groupBy("word").applyInPandasWithState(
        _number, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
