"""Model jobs over the tables: the laws that their results keep."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from opsight.plans import  series_jobs, text_models


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_every_comment_has_a_main_topic(spark, base):
    rows = text_models.comment_topics(spark, base, ks=(2, 3)).collect()
    assert len(rows) == len({r.case_id for r in rows}) > 0
    topics = {r.topic: r for r in rows}
    for t, r in topics.items():
        assert r.documents == sum(x.topic == t for x in rows) and len(r.top_terms) == 5
    order = sorted(topics.values(), key=lambda r: r["rank"])
    assert [r.documents for r in order] == sorted((r.documents for r in order), reverse=True)


def test_a_week_without_ratings_keeps_its_place():
    weeks = pd.date_range("2024-01-07", periods=30, freq="7D")
    csat = [50.0 + 10 * (i % 4) for i in range(30)]
    rows = pd.DataFrame({"week_start": weeks.date, "csat": csat})
    out = series_jobs._hw_weekly_group(4, 4)(rows.drop(index=[9, 10]))
    past, ahead = out[out.kind == "history"], out[out.kind == "forecast"]
    assert list(past.week_start) == list(weeks.date) and list(past.index[past.actual.isna()]) == [9, 10]
    assert [round(y, -1) for y in ahead.yhat] == [70, 80, 50, 60]


def test_staff_sentiment_on_held_out_answers(spark, sf001):
    out = text_models.staff_sentiment(spark, sf001)
    assert out.agg(F.avg((F.col("sentiment") == F.col("predicted")).cast("double"))).first()[0] >= 0.8
