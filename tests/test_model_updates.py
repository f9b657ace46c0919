"""A kept item model brought up to date equals one that is fitted anew."""

from __future__ import annotations

import random

import pytest

from ravelin.operators import recommend as rec
from ravelin.plans import recommender as plans
from ravelin.plans import recommender_sql as sql

from .conftest import duck, rows_of, sql_rows

KIND = "user_id bigint, movie_id bigint, rating double, rated_at bigint"


def _same(model, events):
    fitted = rec.fit(rec.latest_ratings(events), 3)
    assert rows_of(model.edges) == rows_of(fitted.edges)
    assert rows_of(model.norms) == rows_of(fitted.norms)
    assert rows_of(model.ratings.drop("rated_at")) == rows_of(fitted.ratings)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_update_job_against_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(plans.item_cf_model_update(spark, data_dir)) == sql_rows(
        duck(data_dir), sql.ITEM_CF_MODEL_UPDATE_SQL)
