"""Test the analytics against hand-computed values and brute-force reference results."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from closebell import schemas
from closebell.analytics import comovement, price_history
from closebell.queries import analytics, marts_sql
from tests.support import assert_same_rows, make_dataframe, sql_to_pandas

DAYS = 90


@pytest.fixture(scope="module")
def returns() -> pd.DataFrame:
    """Daily returns for a chain of correlated stocks, independent stocks and edge-case series."""
    rng = np.random.default_rng(1)
    shocks = rng.normal(size=(DAYS, 30))
    series = {f"CHAIN{n * 7 % 20}": shocks[:, n : n + 3].sum(axis=1) for n in range(20)}
    series |= {f"ÖWN{n}": rng.normal(size=DAYS) for n in range(5)}
    cloned_symbols = (
        "OTHER_SECTOR",
        "UNKNOWN1",
        "UNKNOWN2",
        "UNLISTED",
        "SHORT",
        "EARLY",
        "LATE",
    )
    series |= dict.fromkeys(cloned_symbols, series["CHAIN0"])
    series["FLAT"] = np.full(DAYS, 0.1)
    series["FLAT_WHILE_SHARED"] = np.r_[np.full(65, 0.1), shocks[:25, 0]]
    pdf = pd.DataFrame(series).round(4)
    pdf.loc[59:, "SHORT"] = pdf.loc[60:, "EARLY"] = pdf.loc[:20, "LATE"] = np.nan
    pdf.loc[::9, "CHAIN7"] = np.nan
    return pdf


@pytest.fixture(scope="module")
def sectors(returns) -> dict[str, str | None]:
    overrides = {
        "OTHER_SECTOR": "tea",
        "UNKNOWN1": "Unknown",
        "UNKNOWN2": "Unknown",
        "UNLISTED": None,
    }
    return dict.fromkeys(returns, "Tea") | overrides


@pytest.fixture(scope="module")
def market(spark, returns, sectors):
    prices = [
        {
            "fact_id": fact_id,
            "symbol": symbol,
            "price": 1.0,
            "change_percentage": change,
            "extracted_at": datetime(2026, 1, 1) + timedelta(day),
        }
        for fact_id, ((symbol, day), change) in enumerate(returns.unstack().items())
    ]
    stocks = [(symbol, symbol, sector) for symbol, sector in sectors.items() if sector]
    return make_dataframe(spark, prices, schemas.PRICES), make_dataframe(
        spark, stocks, schemas.STOCKS
    )


@pytest.fixture(scope="module")
def pairs(returns, sectors) -> dict[tuple[str, str], tuple[int, float]]:
    """Overlapping day count and correlation for each eligible stock pair, in both directions."""
    symbols = [symbol for symbol in returns if sectors[symbol] == "Tea"]
    pair_stats = {}
    for left in symbols:
        for right in set(symbols) - {left}:
            overlap = returns[[left, right]].dropna()
            if len(overlap) >= 60 and overlap.nunique().min() > 1:
                pair_stats[left, right] = len(overlap), round(
                    overlap[left].corr(overlap[right]), 6
                )
    return pair_stats


@pytest.mark.parametrize("block_stocks", [4, 1_000])
def test_clusters_are_connected_components_of_correlation_graph(
    market, returns, pairs, block_stocks
):
    edges = [pair for pair, (_, correlation) in pairs.items() if correlation >= 0.5]
    labels = {symbol: symbol for symbol in returns}
    for _ in returns:
        for src, dst in edges:
            labels[src] = min(labels[src], labels[dst])
    sizes = Counter(labels.values())
    degrees = Counter(src for src, _ in edges)
    assert max(sizes.values()) > max(degrees.values()) + 1
    assert_same_rows(
        comovement.find_correlation_clusters(*market, block_stocks=block_stocks),
        [
            (symbol, labels[symbol], sizes[labels[symbol]], degrees[symbol])
            for symbol in returns
        ],
    )


@pytest.mark.parametrize("block_stocks", [4, 1_000])
def test_top_correlated_peers_match_brute_force(market, returns, pairs, block_stocks):
    expected = []
    for symbol in returns:
        peers = [
            (right, *stats) for (left, right), stats in pairs.items() if left == symbol
        ]
        top_peers = sorted(peers, key=lambda peer: (-peer[2], peer[0]))[:3]
        expected += [(symbol, rank, *peer) for rank, peer in enumerate(top_peers, 1)]
    assert_same_rows(
        comovement.find_top_correlated_peers(*market, block_stocks=block_stocks),
        expected,
    )


def test_earlier_prices_are_adjusted_for_splits_but_not_other_gaps(spark):
    cases = [
        (100.0, None, None, 250.0),
        (51.0, 50.0, 2.0, 255.0),
        (52.0, 25.5, None, 260.0),
        (40.0, 41.0, None, 200.0),
        (210.0, 200.0, 0.2, 210.0),
    ]
    rows = [
        {"fact_id": n, "symbol": "A", "price": price, "prev_close": prev_close}
        | {"extracted_at": datetime(2026, 1, 5 + n)}
        for n, (price, prev_close, _, _) in enumerate(cases)
    ]
    adjusted_df = price_history.adjust_for_splits(
        make_dataframe(spark, rows, schemas.PRICES)
    )
    assert_same_rows(
        adjusted_df.select("split_ratio", "adjusted_price"),
        [case[2:] for case in cases],
    )


def assert_is_quantile(
    estimate, values: pd.Series, probability: float, rank_error: float
) -> None:
    samples = values.to_numpy(float)
    is_equal = np.isclose(samples, float(estimate), rtol=1e-9, atol=1e-11)
    num_below = np.sum((samples < float(estimate)) & ~is_equal)
    assert is_equal.any()
    assert num_below <= (probability + rank_error) * len(samples) + 1
    assert num_below + is_equal.sum() >= (probability - rank_error) * len(samples) - 1


@pytest.fixture(params=["full_tables", "odd_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_feature_quantiles_are_within_rank_error(spark, data_dir):
    mart_pdf = sql_to_pandas(marts_sql.INVESTMENT_SIGNALS, data_dir)
    quantiles = analytics.feature_quantiles(spark, data_dir).collect()
    assert (
        len({(row.feature, row.cut_no) for row in quantiles})
        == len(quantiles)
        == 5 * 31
    )
    for row in quantiles:
        values = mart_pdf[row.feature].dropna()
        assert row.value_count == len(values)
        assert_is_quantile(row.cut_value, values, row.cut_no / 32, rank_error=0.001)


def test_sector_return_tails_are_within_rank_error(spark, data_dir):
    closes_sql = f"""
        SELECT coalesce(sector, 'Unknown') AS sector, daily_change_pct,
            date_trunc('month', trade_date)::DATE AS month_start
        FROM ({marts_sql.DAILY_CLOSES}) LEFT JOIN dim_stocks ON symbol = stock_symbol
        WHERE daily_change_pct IS NOT NULL"""
    groups = sql_to_pandas(closes_sql, data_dir).groupby(["sector", "month_start"])[
        "daily_change_pct"
    ]
    tails = analytics.sector_return_tails(spark, data_dir).collect()
    assert len(tails) == len(groups)
    for row in tails:
        values = groups.get_group((row.sector, row.month_start))
        assert row.value_count == len(values)
        for estimate, probability in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_is_quantile(estimate, values, probability, rank_error=0.005)
