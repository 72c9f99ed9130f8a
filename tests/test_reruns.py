"""Reruns on the same or other rows, and odd values that once stopped a job."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import approx, metrics
from quarry.sources import rating_lines

SCHEMA = "user_id int, item_id int, rating double, rated_at timestamp, loaded_at timestamp"


def _ratings(spark, users):
    at = dt.datetime(2005, 1, 1)
    return spark.createDataFrame([(u, i, float(u % 5 + 1), at, at) for u in users for i in range(3)], SCHEMA)


@pytest.mark.parametrize("time, known", [("1104537600", True), ("9223372036854", True), ("9223372036855", False),
                                         ("20081231235959", False), ("99999999999999999999", False), ("-5", False)])
def test_any_time_field_can_be_read(spark, time, known):
    lines = spark.createDataFrame([(f"1::2::3::{time}",)], "value string")
    typed = rating_lines.typed_columns(F.col("value"))
    row = lines.select(rating_lines.line_status(F.col("value")).alias("status"), typed["rated_at"].isNotNull().alias("known")).first()
    assert (row.status, row.known) == ("ok", known)


def test_ids_end_where_their_field_ends(spark):
    lines = spark.createDataFrame([("1\n::2::3",), ("1::2\r::3",), ("1::2::3\n",)], "value string")
    assert [r.status for r in rating_lines.validate_rating_lines(lines).collect()] == ["bad_id", "bad_id", "ok"]


def test_hot_items_among_more_items_than_are_tracked(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 10 < 3, F.col("id") % 10).otherwise(F.col("id")).cast("int").alias("item_id"))
    found = {r.item_id: r.n_rows for r in approx.approx_hot_items(rows).collect()}
    assert set(found) == {0, 1, 2}
    assert all(abs(n - 20_000) <= 0.001 * 200_000 for n in found.values())


def test_binned_auc_without_scores_is_null(spark):
    row = metrics.binned_auc(spark.createDataFrame([], "score double, label double")).first()
    assert row.n_rows == 0 and row.auc is None
