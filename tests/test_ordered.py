"""Running values over ranges of rows, against a plain scan of each key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chaintables.operators.ordered import global_position, in_ranges, prefix_max, previous_value


def test_a_busy_key_is_spread_and_right(spark):
    rng = random.Random(3)
    # One key holds nearly all rows, all within a few ticks.
    rows = [("busy" if i % 50 else f"k{i}", rng.randrange(5), i, rng.choice([None, *range(100)])) for i in range(3000)]
    order = ["t", "id"]
    ranged = in_ranges(spark.createDataFrame(rows, "key string, t long, id long, v long"), ["key"], order)
    sizes = [r["count"] for r in ranged.groupBy("key", "range").count().collect()]
    assert max(sizes) < 1000
    bucket = F.col("range")
    got = prefix_max(ranged, ["key"], order, "v", bucket, "best")
    got = previous_value(got, ["key"], order, "v", bucket, "before")
    got = {r.id: (r.best, r.before, r.nth) for r in global_position(got, ["key"], order, bucket, "nth").collect()}
    seen: dict[str, list] = {}
    for key, _, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        past = seen.setdefault(key, [])
        known = [x for x in [*past, v] if x is not None]
        assert got[i] == (max(known) if known else None, past[-1] if past else None, len(past) + 1)
        past.append(v)
