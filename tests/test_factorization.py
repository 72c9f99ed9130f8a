"""ALS half-steps, the unscaled loop, resume, built-in ALS and top-k against NumPy."""

import hashlib
import os
import threading

import numpy as np
import pytest
from quarry.plans import recommendation


def u(key: str) -> float:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32


def _ratings(seed=1, n_users=12, n_items=7, n=70):
    rng = np.random.default_rng(seed)
    rows = [(int(rng.integers(1, n_users + 1)), int(rng.integers(100, 100 + n_items)),
             float(rng.integers(1, 11)) / 2) for _ in range(n)]
    rows.append(rows[0])  # a repeated pair counts twice
    rows.append((99, 100, -1.0))  # a non-positive rating, dropped by implicit training
    return rows


def numpy_als(rows, rank, iterations, reg, implicit, alpha=1.0):
    if implicit:
        rows = [r for r in rows if r[2] > 0]
    users = sorted({r[0] for r in rows})
    items = sorted({r[1] for r in rows})
    X = {uid: np.array([u(f"{uid}:{k}") for k in range(rank)]) for uid in users}
    Y = {}

    def solve(side_rows, fixed, key_of, other_of):
        out = {}
        gram = sum(np.outer(v, v) for v in fixed.values()) if implicit else 0
        for key in sorted({key_of(r) for r in side_rows}):
            A = np.eye(rank) * reg + gram
            b = np.zeros(rank)
            for r in side_rows:
                if key_of(r) == key:
                    f = fixed[other_of(r)]
                    if implicit:
                        A += alpha * r[2] * np.outer(f, f)
                        b += (1 + alpha * r[2]) * f
                    else:
                        A += np.outer(f, f)
                        b += r[2] * f
            out[key] = np.linalg.solve(A, b)
        return out

    for _ in range(iterations):
        Y = solve(rows, X, lambda r: r[1], lambda r: r[0])
        X = solve(rows, Y, lambda r: r[0], lambda r: r[1])
    return X, Y


@pytest.mark.parametrize("side", ["user", "item"])
def test_fold_in_matches_numpy(spark, sf001, side):
    from quarry.plans import recommendation as rec

    solve_key, fixed_key, prefix = (("user_id", "item_id", "i") if side == "user"
                                    else ("item_id", "user_id", ""))
    fn = rec.fold_in_users_hashed if side == "user" else rec.item_cold_start_fold_in
    got = {r[solve_key]: (r.n_rows, np.array(r.factors)) for r in fn(spark, sf001).collect()}
    by_key = {}
    for r in rec.split_ratings(spark, sf001)[1].collect():
        by_key.setdefault(r[solve_key], []).append(r)
    assert set(got) == set(by_key) and len(got) > 0
    for key, rows in by_key.items():
        a, b = np.eye(10), np.zeros(10)
        for r in rows:
            f = np.array([u(f"{prefix}{r[fixed_key]}:{k}") for k in range(10)])
            a += np.outer(f, f)
            b += r.rating * f
        n, x = got[key]
        assert n == len(rows)
        np.testing.assert_allclose(x, np.linalg.solve(a, b), rtol=1e-9, atol=1e-9)


def test_unscaled_top_items_are_unrated_catalogue_movies(spark, sf001, scratch_dir):
    from quarry.plans import recommendation as rec

    top = rec.recommend_top_items_unscaled(spark, sf001, out_dir=scratch_dir).collect()
    train = rec.split_ratings(spark, sf001)[0].select("user_id", "item_id").collect()
    rated = {(r.user_id, r.item_id) for r in train}
    catalogue = {r.item_id for r in spark.read.parquet(os.path.join(sf001, "movies.parquet")).collect()}
    assert top
    per_user = {}
    for r in top:
        assert (r.user_id, r.item_id) not in rated and r.item_id in catalogue
        per_user.setdefault(r.user_id, []).append((r.rank, r.score))
    for ranks in per_user.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))


def test_hashed_errors_take_held_out_pairs_only(spark, sf001):
    held_out = recommendation.split_ratings(spark, sf001)[1].groupBy("user_id", "item_id").count()
    terms = recommendation._hashed_pair_terms(spark, sf001).select("user_id", "item_id", "k")
    assert sorted(map(tuple, terms.collect())) == sorted(map(tuple, held_out.collect()))
