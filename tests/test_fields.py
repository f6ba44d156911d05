"""Price, number and mean rules on texts made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimflow.functions.fields import exact_mean, is_plain_decimal, parse_number
from claimflow.session import checkpoint_dir


def test_a_line_break_after_a_number_makes_it_no_number(spark):
    rows = spark.createDataFrame([("12.5",), (" 12.5 ",), ("12.5\n",), ("NaN",)], "t string")
    assert [r[0] for r in rows.select(is_plain_decimal("t")).collect()] == [True, True, False, False]


def test_only_finite_numbers_are_numbers(spark):
    rows = spark.createDataFrame([("8.5",), ("NaN",), ("-Infinity",), ("x",), (None,)], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [8.5, None, None, None, None]


@pytest.mark.parametrize("kind", ["decimal(30,6)", "decimal(38,6)"])
def test_means_round_once_whatever_the_type_of_the_sum(spark, kind):
    total, count = F.lit("303760.12").cast(kind), F.lit(30001).cast("long")
    assert spark.range(1).select(exact_mean(total, count)).first()[0] == 10.12


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Nothing:
        def isEmpty(self):
            return True

        def __getattr__(self, name):
            return lambda *_: self

    class Context(Nothing):
        master, _jsc = "spark://host:7077", Nothing()

        def getConf(self):
            return {}

    class Session:
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="share"):
        checkpoint_dir(Session())
