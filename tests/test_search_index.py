"""The alert text index against SQL and against a search through all texts."""

import os

import pytest
from pyspark.sql import functions as F

from shaftwatch.plans import search_index as S
from shaftwatch.plans.alerts import alert_search
from shaftwatch.streaming.runner import read_batches
from tests.conftest import data_root
from tests.support import assert_same_rows, check_against_sql, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_piece_counts_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert check_against_sql(S.alert_search_index(spark, base), base, S.ALERT_SEARCH_INDEX_SQL)


def test_extended_index_answers_as_a_full_search_does(spark, sf_dir, tmp_path):
    alerts, out = spark.read.parquet(os.path.join(sf_dir, "alerts.parquet")), str(tmp_path)
    half = F.col("alert_id") % 2 == 0
    S.add_to_index(spark, alerts.where(half), out, 0)
    S.add_to_index(spark, alerts, out, 1)  # half of them again
    S.add_to_index(spark, alerts, out, 2)
    S.add_to_index(spark, alerts, out, 1)  # repeated after a failure
    pieces = read_batches(spark, out, "pieces")
    assert pieces.count() == S.text_pieces(alerts).count()
    assert_same_rows(spark_rows(S.piece_counts(pieces)), spark_rows(S.alert_search_index(spark, sf_dir)))
    for word in ("gas", "GAS WARN", "return airway", "0000", "reached threshold", "no such text"):
        for page in (1, 2):
            assert_same_rows(spark_rows(S.indexed_search(spark, out, alerts, word, page)),
                             spark_rows(alert_search(spark, sf_dir, word, page=page)))


def test_characters_beyond_the_basic_plane_and_short_fields(spark, tmp_path):
    alerts = spark.createDataFrame([(1, "A😀b😀", "ab", None, "aaaa", ""), (2, "A😀B", None, None, None, None)],
                                   "alert_id long, " + ", ".join(f"{f} string" for f in S.FIELDS))
    S.add_to_index(spark, alerts, str(tmp_path), 0)
    counts = {tuple(r) for r in S.piece_counts(read_batches(spark, str(tmp_path), "pieces")).collect()}
    assert counts == {("a😀b", 2, 2), ("😀b😀", 1, 1), ("aaa", 1, 1)}
    assert [r.score for r in S.keyword_scores(spark, str(tmp_path), "aaaa").collect()] == [1]
    assert S.keyword_scores(spark, str(tmp_path), "aaaaa").count() == 0
    with pytest.raises(ValueError):
        S.keyword_scores(spark, str(tmp_path), "ab")


def test_long_text_is_cut_in_one_pass(spark):
    row = spark.createDataFrame([(1, "A1", None, "", "x" * 30_000 + "y", "Ab\U0001F600c")],
                                "alert_id long, alert_no string, sensor_name string, location string, "
                                "description string, rule_name string")
    pieces = S.text_pieces(row)
    assert pieces.groupBy("piece").count().collect() and {
        (r.piece, r["count"]) for r in pieces.groupBy("piece").count().collect()} == {
        ("xxx", 29_998), ("xxy", 1), ("ab\U0001F600", 1), ("b\U0001F600c", 1)}
