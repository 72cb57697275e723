"""Reading stored word counts and stop lists, and their failure rules."""

import pytest


def lines(spark, *texts, part="part-r-00000"):
    return spark.createDataFrame([(part, i, t) for i, t in enumerate(texts)], "part_file string, line_no bigint, line string")


def test_one_word_lookup_takes_only_lines_of_that_word(spark):
    from lexdex.plans.stored_jobs import lines_of_word

    rows = [("p0", 0, "a\tb,0,1;"), ("p0", 1, "ab\td,1,1;"), ("p1", 0, "a"), ("p1", 1, "σ\td,0,2;")]
    lines = spark.createDataFrame(rows, "part_file string, line_no bigint, line string")
    assert [r.line_no for r in lines_of_word(lines, "A").collect()] == [0]
    # A term holding a tab is a word of its own: it must not match word 'a' with a tabbed tail.
    assert lines_of_word(lines, "a\tb").count() == 0
    assert [r.part_file for r in lines_of_word(lines, "Σ").collect()] == ["p1"]
