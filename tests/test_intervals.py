import os

import numpy as np
import pytest


def test_parse_number_examples(spark):
    from pyspark.sql import functions as F
    from opsight.functions.scalar import parse_number
    vals = ["87,5%", " 6,25 ", "NULL", "nan", "NaN", "", "#N/D", "1,234", "12.5", "abc", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r.x for r in df.select(parse_number("t").alias("x")).collect()]
    assert got == [87.5, 6.25, None, None, None, None, None, 1.23, 12.5, None, None]


def test_sufficiency_example(spark):
    from pyspark.sql import functions as F
    z2 = 1.96 ** 2 * 0.25
    n = 1000
    assert int(np.ceil(z2 * n / (0.05 ** 2 * (n - 1) + z2))) == 278
