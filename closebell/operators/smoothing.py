"""Exponential smoothing, a recurrence that window functions cannot express."""

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame


def ewma_sorted(df: DataFrame, key: str, alphas: Mapping[str, float]) -> DataFrame:
    """Replace each double column in ``alphas`` with its exponential moving average per key.

    Each key's rows must be contiguous and sorted, as they are after a window. The average starts
    at the first value and is updated using the column's smoothing factor; nulls leave it
    unchanged. Batches are processed one at a time with only the last row carried over, so a full
    series never has to fit in memory.
    """
    alphas = dict(alphas)

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            pdf = (
                batch
                if last_row is None
                else pd.concat([last_row, batch], ignore_index=True)
            )
            grouped = pdf.groupby(key, sort=False, dropna=False)
            smoothed_pdf = pdf.copy()
            for column, alpha in alphas.items():
                averages = (
                    grouped[column]
                    .ewm(alpha=alpha, adjust=False, ignore_na=True)
                    .mean()
                )
                smoothed_pdf[column] = averages.droplevel(0)
            last_row = smoothed_pdf.tail(1)
            yield smoothed_pdf.tail(len(batch))

    return df.mapInPandas(smooth_batches, df.schema)
