"""Evaluate models on held-out data."""

import os
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from tests.rows import make_input_df, header, view
from tillhouse.analytics import models
from tillhouse.plans import sql_parts as sql


@pytest.fixture(scope="module")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_identical_buyers_form_one_segment(spark):
    orders_df = make_input_df(
        spark, "order_info", [header(i, 0, user_id=i) for i in range(3)]
    )
    assert {
        row.segment
        for row in models.segment_buyers(orders_df, date(2024, 3, 6)).collect()
    } == {0}
