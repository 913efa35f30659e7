import pytest

from sectorsift.llm import plans
from sectorsift.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.helpers import assert_matches_sql, assert_same_rows, get_executed_plan
from tests.llm.corpus import documents, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"


def test_sample_matches_sql_without_python_operators(spark, sample_tables):
    result = plans.without_boilerplate(spark, sample_tables)
    assert_matches_sql(result, plans.WITHOUT_BOILERPLATE_SQL, sample_tables)
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("copies_once", [False, True])
def test_removes_only_lines_meeting_min_sites(spark, as_if_large, copies_once):
    unique_text = "\n".join(f"line {number}" for number in range(30_000))
    cases = [
        (1, "a", "menu\nown\n\ntwo sites\n menu\r", "own\n\ntwo sites", 2),
        (2, "b", "two sites\n\nmenu\nMenu", "two sites\n\nMenu", 1),
        (3, "", "menu", "", 1),
        (3, "", "menu", "", 1),
        (4, None, "two sites\nmenu\n", "two sites\n", 1),
        (None, "a", "own\nown\nmenu", "own\nown", 1),
        (5, "a", unique_text.replace("\n", "\nmenu\n"), unique_text, 29_999),
        (6, "c", None, None, 0),
        (7, "c", "\n \n", "\n \n", 0),
    ]
    docs = documents(spark, [case[:3] for case in cases], SCHEMA)
    docs = with_conflicting_columns(
        docs, "n_lines_removed", "row", "cut", "digest", "a.b"
    )
    cleaned = remove_boilerplate(docs, min_sites=3, copies_once=copies_once)
    assert cleaned.columns == docs.columns
    assert_same_rows(
        cleaned, [(*case[:2], *case[3:], *["extra"] * 4) for case in cases]
    )


def test_copies_once_removes_only_boilerplate_from_mirrored_article(spark):
    # The first copy has a null site, so the second represents all copies and counts as the third site for "menu".
    mirrors = [
        (doc_id, site, "title\nbody\nmenu")
        for doc_id, site in enumerate([None, "c", "a", "b", "d"])
    ]
    docs = documents(
        spark, [*mirrors, (5, "a", "menu\none"), (6, "b", "menu\ntwo")], SCHEMA
    )
    docs = with_conflicting_columns(docs, "copy", "first", "hashes", "site")
    for copies_once, expected_text in ((False, ""), (True, "title\nbody")):
        cleaned = remove_boilerplate(docs, min_sites=3, copies_once=copies_once)
        assert_same_rows(
            cleaned.select("doc_id", "text"),
            list(enumerate([*[expected_text] * 5, "one", "two"])),
        )


def test_exact_counts_correct_low_precision_sketch(spark):
    lines = spark.range(1, 1500, 7).selectExpr(
        "id AS line", "explode(sequence(1, 2 * id)) AS number"
    )
    lines = lines.selectExpr("line", "xxhash64(line, number % line) AS site")
    assert_same_rows(
        find_boilerplate_lines(lines, 400, sketch_bits=7),
        [(n,) for n in range(1, 1500, 7) if n >= 400],
    )


def test_empty_input(spark):
    assert remove_boilerplate(documents(spark, [], SCHEMA)).count() == 0
