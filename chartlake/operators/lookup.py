"""Enrichment of a key column through a caller-supplied batched lookup.

Keys are spread over tasks by hash; each task cuts its keys into batches of
at most ``size`` and calls ``fetch`` once per batch, so a remote service sees
bounded requests. Spark may rerun a task, so ``fetch`` must be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALBUM_BATCH = 20
TRACK_BATCH = 100


def batched_lookup(keys: DataFrame, key: str, fetch: Callable[[list[str]], list[dict]], schema: str,
                   size: int = TRACK_BATCH, partitions: int | None = None) -> DataFrame:
    """Rows returned by ``fetch`` for the distinct non-null values of ``keys[key]``.

    ``fetch`` takes a list of at most ``size`` keys and returns a list of
    dicts matching ``schema`` (missing keys may simply be absent).
    """
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions, key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        for batch in batches:
            pending.extend(batch[key].astype(str).tolist())
            while len(pending) >= size:
                chunk, pending = pending[:size], pending[size:]
                yield pd.DataFrame(fetch(chunk))
        if pending:
            yield pd.DataFrame(fetch(pending))

    return distinct.mapInPandas(run, schema)
