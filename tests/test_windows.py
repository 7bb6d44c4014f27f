"""Hot-key splitting gives the same answers as plain per-key windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from changeyard.operators.windows import carry_forward_by_key, lead_by_key


def frame(spark):
    rnd = random.Random(7)
    # Made-up keyed series: key 1 is hot, others are small; some values are null.
    rows = [(1, t, rnd.choice([None, t * 10])) for t in range(400)]
    rows += [(k, t, rnd.choice([None, k * 1000 + t])) for k in range(2, 30) for t in range(rnd.randint(0, 6))]
    return spark.createDataFrame(rows, "k long, t long, v long")


def test_lead_matches_window(spark):
    df = frame(spark)
    plain = df.withColumn("nxt", F.lead("v").over(Window.partitionBy("k").orderBy("t")))
    split = lead_by_key(df, ["k"], ["t"], "v", "nxt", hot_rows=37)
    assert plain.exceptAll(split.select(*plain.columns)).count() == 0
    assert split.count() == plain.count()


def test_carry_forward_matches_window(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("c", F.last("v", ignorenulls=True).over(w))
    split = carry_forward_by_key(df, ["k"], ["t"], "v", "c", hot_rows=23)
    assert plain.exceptAll(split.select(*plain.columns)).count() == 0
    assert split.count() == plain.count()
