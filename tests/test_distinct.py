"""Customer bitmaps answer any choice of days, channels and segments as a count over the facts does."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from cxlens.operators import distinct
from star_builder import contact_row, customer_row, key, make_star, nps_row


def test_any_choice_equals_a_count_over_the_facts(spark):
    rng, first = random.Random(1), date(2025, 1, 1)
    people = [1, 2, 32_768, 32_769, 65_537, 200_000, 0, -5, None]
    segments = {1: "A", 2: "A", 32_768: "B", 32_769: None, 65_537: "B", 0: "A"}
    days = [first + timedelta(days=k) for k in range(60)]
    nps = [nps_row(k, rng.choice(people), rng.choice(days), 5, rng.choice([1, 2, 9, None])) for k in range(300)]
    contacts = [contact_row(k, rng.choice(people), rng.choice(days), channel_id=rng.choice([1, 2])) for k in range(200)] * 2
    star = make_star(spark, customers=[customer_row(c, segment) for c, segment in segments.items()], nps=nps, contacts=contacts)
    bitmaps = distinct.customer_bitmaps(star).cache()
    assert bitmaps.where("fact = 'contacts'").count() <= 200
    for _ in range(5):
        chosen, channels, of = {key(d) for d in rng.sample(days, 9)}, rng.sample([1, 2, 9], 2), rng.sample(["A", "B"], rng.randint(1, 2))
        rows = bitmaps.where(F.col("date_id").isin(*chosen) & F.col("channel_id").isin(channels) & F.col("segment").isin(of) & (F.col("fact") == "nps"))
        want = {r[1] for r in nps if r[3] in chosen and r[2] in channels and segments.get(r[1]) in of}
        assert (distinct.count_customers(rows, []).first()[0] or 0) == len(want)
    by_segment = {r.segment: r.customers for r in distinct.count_customers(bitmaps, ["segment"]).collect()}
    assert by_segment == {"A": 3, "B": 2, None: 3}
    bitmaps.unpersist()
