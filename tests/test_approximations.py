"""Approximate queries meet their stated error bounds on the given tables."""

import os

import pytest

from reelspark.operators import features, profile
from reelspark.operators.prepare import joined_rows
from reelspark.plans import jobs
from reelspark.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    r, m, u = tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.users(spark, data_dir)
    got = features.approx_median_year(r, m, u).first()
    years = sorted(x.release_year for x in joined_rows(r, m, u).select("release_year").collect()
                   if x.release_year is not None)
    n = len(years)
    assert got.non_null_rows == n
    ranks = [i + 1 for i, y in enumerate(years) if y == got.approx_median_year]
    assert ranks and min(abs(rk - n / 2) for rk in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    r, m, u = tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.users(spark, data_dir)
    exact = {x.stage: x for x in profile.dataset_profile(r, m, u).collect()}
    for row in jobs.approx_dataset_profile(spark, data_dir).collect():
        e = exact[row.stage]
        assert row.rows == e.rows
        for got, want in ((row.approx_users, e.distinct_users), (row.approx_movies, e.distinct_movies)):
            if want is None:
                assert got is None
            elif want < 20:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want
