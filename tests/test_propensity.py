"""Purchase propensity on devices made up for the test."""

import datetime as dt
import random

import pytest
from rows import flat_event, flat_frame

from clickpath.plans import propensity

FIRST = dt.date(2025, 9, 2)


@pytest.fixture(scope="module")
def flat(spark):
    """Frequent visitors buy about every other week, others hardly ever."""
    rng, rows = random.Random(2), []
    for i in range(300):
        keen = i % 4 == 0
        for day in range(90):
            if rng.random() < (0.5 if keen else 0.15):
                name = "purchase" if keen and rng.random() < 0.12 else "page_view"
                rows.append(flat_event(event_time=f"{FIRST + dt.timedelta(days=day)}T10:00:00", user_pseudo_id=f"d{i}", event_name=name))
    return flat_frame(spark, rows)


def test_buyers_rank_high_and_chances_are_calibrated(flat):
    scores = propensity.purchase_propensity(flat, "2025-11-16")
    quality = propensity.ranking_quality(scores, propensity.buyers(flat, "2025-11-16")).first()
    assert quality.auc > 0.8 and 0.6 < quality.mean_ratio < 1.5
    assert scores.count() == flat.where("event_date <= '2025-11-16'").select("user_pseudo_id").distinct().count()


def test_later_rows_change_nothing(flat):
    known = flat.where("event_date <= '2025-11-16'")
    whole, early = ({tuple(r) for r in propensity.purchase_propensity(f, "2025-11-16").collect()} for f in (flat, known))
    assert {d: round(p, 9) for d, p in whole} == {d: round(p, 9) for d, p in early}


def test_no_buyers_and_no_devices(flat):
    quiet = flat.where("event_name <> 'purchase'")
    assert {r.probability for r in propensity.purchase_propensity(quiet, "2025-11-16").collect()} == {0.0}
    assert propensity.purchase_propensity(flat.limit(0), "2025-11-16").count() == 0
    scores = propensity.purchase_propensity(quiet, "2025-11-16")
    assert propensity.ranking_quality(scores, propensity.buyers(quiet, "2025-11-16")).first().mean_ratio is None
