"""Comparing rows inside small cells that may repeat a row in several of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def per_cell(rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``work`` applied to the rows of every ``cell`` that has at least two.

    Many cells share a task and are read one after the other, so memory holds
    one cell at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for cell, part in batch.groupby("cell", sort=False):
                if held and held[0]["cell"].iat[0] != cell:
                    yield from finish(held)
                    held = []
                held.append(part)
        yield from finish(held)

    def finish(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if sum(map(len, held)) > 1:
            yield work(pd.concat(held, ignore_index=True) if len(held) > 1 else held[0].reset_index(drop=True))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, schema)
