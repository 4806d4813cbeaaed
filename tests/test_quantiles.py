import math
import random
from decimal import Decimal

from burdenmart.plans.analytics import exact_quantiles


def _nearest_rank(values, p):
    s = sorted(values)
    return s[math.ceil(len(s) * p / 100) - 1]


def test_exact_quantiles_brute_force(spark):
    rnd = random.Random(5)
    # Made-up amounts: one hot group, repeated values, a negative amount, a NULL group.
    rows = [("hot", Decimal(rnd.randint(0, 500000)) / 100) for _ in range(3000)]
    rows += [("hot", Decimal("123.45"))] * 400 + [("small", Decimal("-5.00")),
                                                  ("small", Decimal("7.10"))]
    rows += [(None, Decimal("1.00")), (None, Decimal("99999.99"))]
    df = spark.createDataFrame(rows, "g string, v decimal(15,2)")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", bucket_width=37).collect()}
    for g in ("hot", "small", None):
        vals = [v for k, v in rows if k == g]
        r = got[g]
        assert r.n == len(vals)
        assert (r.p50, r.p90, r.p99) == tuple(_nearest_rank(vals, p) for p in (50, 90, 99))
        assert abs(r._mean - float(sum(vals)) / len(vals)) < 1e-6
