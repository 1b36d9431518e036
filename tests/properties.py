"""Property checks for the approximation and ML jobs, each named after the job it validates."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import median

import numpy as np

from claimbook.statements import build_statement
from tests.support import assert_rows_equal, run_sql


def select(data_dir, source: str, query: str) -> list[tuple]:
    """Run ``query`` with the named statement available as the ``source`` CTE."""
    return run_sql(data_dir, f"WITH source AS ({build_statement(source)}) {query}")[1]


def check_approx_quarter_coverage(rows, data_dir):
    exact_rows = select(
        data_dir,
        "typed_lines",
        """SELECT ano, trimestre, count(*), count(DISTINCT reg_ans),
                  count(DISTINCT (reg_ans, cd_conta)) FILTER (cd_conta IS NOT NULL)
           FROM source WHERE reg_ans IS NOT NULL AND day IS NOT NULL
           GROUP BY ROLLUP (ano, trimestre) HAVING count(*) > 0""",
    )
    assert_rows_equal([row[1:4] for row in rows], [row[:3] for row in exact_rows])
    distinct_counts = {row[:2]: row[3:] for row in exact_rows}
    for row in rows:
        assert row.grain == (
            "quarter" if row.trimestre else "year" if row.ano else "all"
        )
        for estimate, count in zip(row[4:], distinct_counts[row.ano, row.trimestre]):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def check_approx_claim_quantiles(rows, data_dir):
    query = "SELECT (ano, trimestre), list(amount) FROM source WHERE amount > 0 GROUP BY ALL"
    amounts_by_quarter = dict(select(data_dir, "kept_lines", query))
    assert_rows_equal([row[:2] for row in rows], amounts_by_quarter)
    for row in rows:
        amounts = sorted(amounts_by_quarter[row.ano, row.trimestre])
        assert (row.min_amount, row.max_amount) == (amounts[0], amounts[-1])
        assert row.line_count == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) / len(amounts) <= quantile + 0.002
            assert bisect_right(amounts, estimate) / len(amounts) >= quantile - 0.002


def check_forecast_quarterly_expenses(rows, data_dir):
    expected = select(
        data_dir,
        "consolidate_claim_expenses",
        """SELECT reg_ans, max(valor_despesas) FILTER (trimestre = 3),
                  max(valor_despesas) FILTER (trimestre = 4)
           FROM source WHERE ano = 2025 GROUP BY reg_ans
           HAVING count(*) FILTER (trimestre < 4 AND valor_despesas > 0) = 3""",
    )
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 < row.forecast < math.inf for row in rows)
    eval_rows = [row for row in rows if row.actual_valor]

    def median_abs_log_error(column: str) -> float:
        return median(
            abs(math.log(float(row[column]) / float(row.actual_valor)))
            for row in eval_rows
        )

    if len(eval_rows) >= 100:
        assert median_abs_log_error("forecast") <= 0.6 * median_abs_log_error(
            "previous_valor"
        )


def assert_good_clusters(rows):
    features = np.array([(row.log_size, row.variation) for row in rows])
    labels = np.array([row.profile for row in rows]) - 1
    n_clusters = min(4, len(np.unique(features, axis=0)))
    assert set(labels) == set(range(n_clusters))
    scaled = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
    )
    centroids = np.array(
        [scaled[labels == label].mean(axis=0) for label in range(n_clusters)]
    )
    assert (np.diff(centroids[:, 0]) >= 0).all()
    sq_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.45 * (scaled**2).sum()


def check_score_suspect_filings(rows, data_dir):
    filings = select(
        data_dir, "filing_totals", "SELECT * EXCLUDE (landed_at) FROM source"
    )
    assert_rows_equal([row[1:6] for row in rows], filings)
    ranked = sorted(rows)
    assert [row.place for row in ranked] == list(range(1, len(rows) + 1))
    scores = [row.score for row in ranked]
    assert scores == sorted(scores, reverse=True)
    assert all(0 <= score < math.inf for score in scores)


def check_resolve_insurer_identities(rows, data_dir):
    _, keys = run_sql(
        data_dir,
        """SELECT reg_ans FROM ledger_lines UNION SELECT registro_operadora FROM insurer_registry
           UNION SELECT registro_operadora FROM registry_snapshots EXCEPT SELECT NULL""",
    )
    assert_rows_equal([row[:1] for row in rows], keys)
    rows_by_company = defaultdict(list)
    for row in rows:
        rows_by_company[row.company_id].append(row)
    for company_id, members in rows_by_company.items():
        assert [row.insurer_key for row in members if row.matched_by == "self"] == [
            company_id
        ]
        assert {row.company_keys for row in members} == {len(members)}
