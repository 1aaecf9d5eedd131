import pytest

from boundshift.plans import analysis
from boundshift.plans.restatement import PUBLISHED_SCHEMA

# Made-up published rows: zone 1 in four periods, with a vote tie and a null
# share; zone 2 in one period with a single row and no voters.
ROWS = [
    ("r", 1990, 1, "One", "a", 60, 60.0, 200, 110, 100, 10, "1, 2", "0.5, 0.5"),
    ("r", 1990, 1, "One", "b", 40, 40.0, 200, 110, 100, 10, "1, 2", "0.5, 0.5"),
    ("r", 1994, 1, "One", "a", 50, 50.0, 200, 100, 100, 0, "3", "1"),
    ("r", 1994, 1, "One", "b", 50, 50.0, 200, 100, 100, 0, "3", "1"),
    ("r", 1998, 1, "One", "a", 30, None, 200, 100, 100, 0, "3", "1"),
    ("r", 1998, 1, "One", "b", 70, 70.0, 200, 100, 100, 0, "3", "1"),
    ("r", 2002, 1, "One", "a", 45, 44.125, 200, 102, 102, 0, None, None),
    ("r", 2002, 1, "One", "b", 40, 39.0, 200, 102, 102, 0, None, None),
    ("r", 2002, 1, "One", "c", 17, 16.875, 200, 102, 102, 0, None, None),
    ("r", 2002, 2, "Two", "a", 10, 100.0, 0, 0, 10, 0, "9", "1"),
]


@pytest.fixture
def result(spark, monkeypatch):
    monkeypatch.setattr(analysis, "_published", lambda *_: spark.createDataFrame(ROWS, PUBLISHED_SCHEMA))

    def rows(job, *columns):
        return {tuple(r[c] for c in columns) for r in job(spark, "unused").collect()}

    return rows


def test_winners(result):
    got = result(analysis.zone_winner, "period", "target_id", "winner", "winner_votes", "runner_up", "margin")
    assert got == {(1990, 1, "a", 60, "b", 20.0), (1994, 1, "a", 50, "b", 0.0), (1998, 1, "b", 70, "a", None), (2002, 1, "a", 45, "b", 5.12), (2002, 2, "a", 10, None, None)}


def test_winner_streaks(result):
    got = result(analysis.winner_streaks, "target_id", "category", "first_period", "last_period", "periods")
    assert got == {(1, "a", 1990, 1994, 2), (1, "b", 1998, 1998, 1), (1, "a", 2002, 2002, 1), (2, "a", 2002, 2002, 1)}


def test_vote_swing(result):
    got = result(analysis.vote_swing, "category", "period", "previous_period", "swing")
    assert got == {("a", 1994, 1990, -10.0), ("b", 1994, 1990, 10.0), ("a", 1998, 1994, None), ("b", 1998, 1994, 20.0), ("a", 2002, 1998, None), ("b", 2002, 1998, -31.0)}


def test_turnout(result):
    got = result(analysis.turnout_series, "period", "target_id", "turnout", "invalid_rate")
    assert got == {(1990, 1, 55.0, 9.09), (1994, 1, 50.0, 0.0), (1998, 1, 50.0, 0.0), (2002, 1, 51.0, 0.0), (2002, 2, None, None)}


def test_leading_categories_and_fragmentation(result):
    leading = result(analysis.leading_categories, "period", "target_id", "rank", "category")
    assert {x for x in leading if x[:2] == (2002, 1)} == {(2002, 1, 1, "a"), (2002, 1, 2, "b"), (2002, 1, 3, "c")}
    got = {x[:3]: x[3] for x in result(analysis.fragmentation_index, "period", "target_id", "categories", "effective_number")}
    assert got[1994, 1, 2] == pytest.approx(2) and got[1990, 1, 2] == pytest.approx(1 / (0.36 + 0.16)) and got[2002, 2, 1] == pytest.approx(1)


def test_trend_leaves_out_null_shares(result):
    got = {c: (n, slope, mean) for c, n, slope, mean in result(analysis.share_trend, "category", "periods", "slope", "mean_share")}
    # a: 60, 50 and 44.125 in 1990, 1994 and 2002.
    xs, ys = (1990, 1994, 2002), (60, 50, 44.125)
    x, y = sum(xs) / 3, sum(ys) / 3
    slope = sum((a - x) * (b - y) for a, b in zip(xs, ys)) / sum((a - x) ** 2 for a in xs)
    assert got["a"] == (4, pytest.approx(slope), pytest.approx(y))
    assert set(got) == {"a", "b"}


def test_wide_shares_fill_absent_categories(result):
    got = result(analysis.wide_shares, "period", "target_id", "a", "b", "c")
    assert (1990, 1, 60.0, 40.0, 0.0) in got and (2002, 2, 100.0, 0.0, 0.0) in got and len(got) == 5


def test_category_reach(result):
    got = result(analysis.category_reach, "period", "category", "zones", "votes", "max_share", "median_share")
    assert (2002, "a", 2, 55, 100.0, 44.125) in got and (1990, "b", 1, 40, 40.0, 40.0) in got


def test_lineage(result):
    got = result(analysis.lineage_edges, "period", "target_id", "source_id", "weight", "position")
    assert got == {(1990, 1, 1, 0.5, 1), (1990, 1, 2, 0.5, 2), (1994, 1, 3, 1.0, 1), (1998, 1, 3, 1.0, 1), (2002, 2, 9, 1.0, 1)}
