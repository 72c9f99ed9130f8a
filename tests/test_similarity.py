"""Similar movies, backtests and reruns on grown tables, against plain computations."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from quarry.operators.backtest import backtest
from quarry.plans import recommendation


def _similar_by_hand(rows, k=10):
    of_user, norm = defaultdict(dict), defaultdict(float)
    for user, item, rating in rows:
        of_user[user][item] = rating
        norm[item] += rating * rating
    dot, common = defaultdict(float), defaultdict(int)
    for ratings in of_user.values():
        for a, x in ratings.items():
            for b, y in ratings.items():
                if a != b and norm[a] and norm[b]:
                    dot[a, b] += x * y
                    common[a, b] += 1
    lists = defaultdict(list)
    for (a, b), total in dot.items():
        lists[a].append((-round(total / (math.sqrt(norm[a]) * math.sqrt(norm[b])), 9), b, common[a, b]))
    return {(a, rank): (b, -s, n) for a, best in lists.items() for rank, (s, b, n) in enumerate(sorted(best)[:k], 1)}


def _check(found, rows):
    expected = _similar_by_hand(rows)
    found = {(r.item_id, r.rank): (r.similar_item_id, r.similarity, r.n_common) for r in found.collect()}
    assert {key: row[0::2] for key, row in found.items()} == {key: row[0::2] for key, row in expected.items()}
    assert all(row[1] == pytest.approx(expected[key][1], abs=2e-9) for key, row in found.items())


def test_backtest_trains_on_the_past_only(spark, scratch_dir):
    rng = np.random.default_rng(8)
    days = [dt.datetime(2005, 6, 1) + dt.timedelta(days=int(d)) for d in rng.integers(0, 1000, 400)]
    rows = [(int(u), int(i), float(r) / 2, day) for (u, i, r), day in zip(rng.integers((-3, 0, 1), (20, 12, 11), (400, 3)), days)]
    rows += [(1, 1, None, days[0]), (1, 1, float("nan"), days[0]), (1, 1, 3.0, None)]
    frame = spark.createDataFrame(rows, "user_id int, item_id int, rating double, rated_at timestamp")
    cutoffs = [dt.date(2005, 1, 1), dt.date(2006, 1, 1), dt.date(2007, 1, 1), dt.date(2010, 1, 1)]
    found = backtest(frame, [(c, c.replace(year=c.year + 1)) for c in cutoffs], os.path.join(scratch_dir, "all"), 3, 4).orderBy("cutoff").collect()
    assert [r.cutoff for r in found] == cutoffs
    for r in found:
        start, end = (dt.datetime(r.cutoff.year + k, 1, 1) for k in (0, 1))
        good = [row for row in rows if row[2] is not None and row[2] == row[2] and row[3] is not None]
        train, test = [row for row in good if row[3] < start], [row for row in good if start <= row[3] < end]
        assert (r.n_train, r.n_test) == (len(train), len(test))
        if not train or not test:
            assert tuple(r)[3:] == (0, None, None)
            continue
        users, items = ({row[k] for row in train} for k in (0, 1))
        scored = [row for row in test if row[0] in users and row[1] in items]
        path = os.path.join(scratch_dir, str(r.cutoff.year))
        x, y = recommendation.fz.fit_als_unscaled(spark.createDataFrame(train, frame.schema), path, 3, 4)
        x, y = ({row.id: np.array(row.factors) for row in side.collect()} for side in (x, y))
        assert r.n_scored == len(scored)
        assert r.rmse_factors == pytest.approx(math.sqrt(np.mean([(x[u] @ y[i] - rating) ** 2 for u, i, rating, _ in scored])))
        mu = np.mean([row[2] for row in train])
        b_i = {i: sum(row[2] - mu for row in train if row[1] == i) / (sum(row[1] == i for row in train) + 25) for i in items}
        b_u = {u: sum(row[2] - mu - b_i[row[1]] for row in train if row[0] == u) / (sum(row[0] == u for row in train) + 10) for u in users}
        assert r.rmse_bias == pytest.approx(math.sqrt(np.mean([(mu + b_u[u] + b_i[i] - rating) ** 2 for u, i, rating, _ in scored])))
