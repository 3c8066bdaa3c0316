"""Check Pearson's chi-square test of independence against full contingency tables and hand-computed results."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.compare import assert_same_rows
from tests.support.textbook import chi_square_tail, group_values, chi_square_test
from tripstats.functions import distributions
from tripstats.operators.independence import independence_tests


@pytest.mark.parametrize("job", ["missing_at_random_tests"])
def test_missing_at_random_results_match_reference(job, result, sql):
    counts = sql("SELECT * FROM missing_by_level")
    contingency_tables = group_values(
        counts, ["column_name", "factor"], lambda row: (row["missing"], row["present"])
    )
    expected = [
        {
            "column_name": column,
            "factor": factor,
            "missing": sum(row[0] for row in table),
            **chi_square_test(table),
        }
        for (column, factor), table in contingency_tables.items()
        if all(map(any, zip(*table)))
    ]
    assert_same_rows(result, expected, tolerance=1e-8)


def test_chi_square_for_partial_perfect_and_no_association_and_single_level(spark):
    # 15 of the 20 null-group rows are missing, versus 5 of the other 20. Each cell is 5 from its expected count of 10.
    row_id = col("id")
    is_missing = (row_id < 15) | (row_id >= 35)
    outcomes = {
        "lost": is_missing,
        "never": lit(None).cast("boolean"),
        "always": lit(True),
    }
    factors = {
        "group": when(row_id >= 20, "null"),
        "itself": is_missing,
        "fifth": row_id % 5,
        "constant": lit("a"),
    }
    assert sorted(independence_tests(spark.range(40), outcomes, factors).collect()) == [
        ("lost", "constant", 20, 1, 0, None, None, None),
        ("lost", "fifth", 20, 5, 5, 0.0, 0.0, 1.0),
        pytest.approx(("lost", "group", 20, 2, 0, 10.0, 0.5, math.erfc(math.sqrt(5)))),
        pytest.approx(
            ("lost", "itself", 20, 2, 0, 40.0, 1.0, math.erfc(math.sqrt(20)))
        ),
    ]


def test_chi_square_tail_is_accurate_from_one_to_a_million_degrees_of_freedom(frame):
    cases = [
        (max(dof + z * math.sqrt(2 * dof), 0.0), dof)
        for dof in (1, 2, 7, 999, 10**6)
        for z in (-2, 0, 1, 8, 20)
    ]
    df = frame(cases, "value double, dof long").withColumn(
        "tail", distributions.chi_square_tail("value", "dof")
    )
    assert all(
        math.isclose(row.tail, chi_square_tail(row.value, row.dof), rel_tol=1e-7)
        for row in df.collect()
    )
