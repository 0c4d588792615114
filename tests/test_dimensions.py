"""Address history, locations, sellers and repeated rows, with results worked out by hand on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators.ordering import copy_numbers
from starforge.operators.quality import ConstraintViolation
from starforge.plans import dimensions, marts, redelivery


def test_an_address_that_comes_back_is_a_new_version(spark):
    visits = [  # person, hour of the order, address
        (1, 5, "C", None), (1, 1, "A", None), (1, 2, "A", None), (1, 3, "B", None), (1, 4, "A", None), (2, 1, "A", None), (3, 9, None, None),
        (3, 8, None, None)]
    rows = spark.createDataFrame([(p, f"2018-01-01 0{h}:00:00", i, a, b) for i, (p, h, a, b) in enumerate(visits)],
                                 "person bigint, at string, line_no bigint, city string, state string")
    found = dimensions.versions_in_order(rows, "person", ["at", "line_no"], ("city", "state"), "at").collect()
    assert sorted((r["person"], r["version"], r["city"], r["valid_from"][12:13], r["valid_to"] and r["valid_to"][12:13], r["is_current"],
                   r["rows"]) for r in found) == [
        (1, 1, "A", "1", "3", False, 2), (1, 2, "B", "3", "4", False, 1), (1, 3, "A", "4", "5", False, 1), (1, 4, "C", "5", None, True, 1),
        (2, 1, "A", "1", None, True, 1), (3, 1, None, "8", None, True, 2)]


def test_locations_agree_across_case_accents_and_blanks(spark):
    rows = [("1", "São  Paulo", "sp"), ("1", " SÃO PAULO ", " SP "), ("1", "osasco", "SPX"), ("2", "b'ue\"no", "RJ"), ("2", "alto", "MG"),
            ("3", "NA", ""), ("3", None, "1A"), ("4", "NA", "BA"), ("4", "na", None), ("5", "Ñ ç ö ǻ  x", "ßa")]
    found = dimensions.agreed_locations(spark.createDataFrame(rows, "zip_prefix string, city string, state string"))
    assert sorted(map(tuple, found.collect())) == [
        ("1", "sao paulo", "SP", 3), ("2", "alto", "MG", 2), ("3", None, None, 2), ("4", "na", "BA", 2), ("5", "n c o a x", None, 1)]


def test_a_repeated_seller_fails(spark):
    sellers = spark.createDataFrame([("s1", "1", "a", "SP", 2), ("s2", "NA", "b", "SP", 1)], "seller_id string, "
                                    "seller_zip_code_prefix string, seller_city string, seller_state string, line_no bigint")
    assert sorted(map(tuple, dimensions.keyed_sellers(sellers).collect())) == [(1, "s2", None, "b", "SP"), (2, "s1", "1", "a", "SP")]
    with pytest.raises(ConstraintViolation):
        dimensions.keyed_sellers(sellers.union(sellers))


def test_copies_are_numbered_and_written_once(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (1, "a"), (3, "a"), (1, "a"), (None, "c"), (None, "c")], "line_no bigint, value string")
    marked = sorted(((r["line_no"] or 0, r["copy_no"], r["is_repeat"]) for r in redelivery.marked_copies(rows).collect()))
    assert marked == [(0, 1, False), (0, 2, True), (1, 1, False), (1, 2, True), (1, 3, True), (2, 1, False), (3, 1, False)]
    assert sorted(r["line_no"] or 0 for r in redelivery.write_without_repeats(rows, "made-up").collect()) == [0, 1, 2, 3]


def test_a_key_with_most_rows_is_numbered_in_many_tasks(spark):
    """No operator of the plan gathers the rows of one key."""
    rows = spark.range(5000).select((F.col("id") % 10 == 0).cast("long").alias("k"), "id")
    found = copy_numbers(rows, ["k"], "id")
    assert "Window" not in found._jdf.queryExecution().toString()
    assert found.where("k = 0").agg(F.max("copy_no"), F.countDistinct("copy_no")).first() == (4500, 4500)


def test_words_count_once_a_review_with_their_accents(spark):
    rows = [(1, 1, "Ruim! RUIM, d'água"), (2, 5, "água boa; água"), (2, 5, "água boa; água"), (3, 2, "NA"), (4, 2, None), (5, 2, "123 ...")]
    found = marts.word_scores(spark.createDataFrame(rows, "line_no bigint, review_score int, review_comment_message string"))
    assert sorted(map(tuple, found.collect())) == [
        ("água", 1, 0, 0.0), ("boa", 1, 0, 0.0), ("d", 1, 1, 1.0), ("ruim", 1, 1, 1.0), ("água", 2, 1, 0.5)]
