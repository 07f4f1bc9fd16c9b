from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from inkwell.functions.ranking import carry_last, first_per_key, positions, running_sum

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 9))),
    min_size=0, max_size=40)


def _frame(spark, rows):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    # One key holds most rows, as a viral post would.
    data += [(1000 + i, 7, i % 5, i) for i in range(60)]
    return spark.createDataFrame(data, "id long, k long, t long, v long").repartition(5)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy)
def test_helpers_match_plain_windows(spark, rows):
    df = _frame(spark, rows)
    order = [F.col("t").asc(), F.col("id").asc()]
    w = Window.partitionBy("k").orderBy("t", "id")

    got = {r.id: r.position for r in positions(df, order, ["k"]).collect()}
    want = {r.id: r.p for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    assert got == want

    got = {r.id: r.position for r in positions(df, order).collect()}
    want = {r.id: r.p for r in df.select(
        "id", F.row_number().over(Window.orderBy("t", "id")).alias("p")).collect()}
    assert got == want

    got = {r.id: r.c for r in carry_last(df, ["k"], order, F.col("v"), "c").collect()}
    prev = w.rowsBetween(Window.unboundedPreceding, -1)
    want = {r.id: r.c for r in df.select("id", F.last("v", True).over(prev).alias("c")).collect()}
    assert got == want

    got = {r.id: r.s for r in running_sum(df, ["k"], order, F.coalesce("v", F.lit(0)), "s").collect()}
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    want = {r.id: r.s for r in df.select(
        "id", F.sum(F.coalesce("v", F.lit(0))).over(upto).alias("s")).collect()}
    assert got == want


def test_first_per_key_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, 5), (1, 3, 5), (2, 4, None)],
                               "k long, id long, t long")
    got = {r.k: r.id for r in first_per_key(
        df, ["k"], [F.col("t").isNull(), F.col("t"), F.col("id")], ["id"]).collect()}
    assert got == {1: 2, 2: 4}


def test_hot_key_is_spread_over_tasks(spark):
    from inkwell.functions import ranking
    # One key holds 90% of the rows, like a viral post.
    rows = [(i, 1 if i % 10 else 2 + i, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k long, t long")
    # At this size AQE would merge all range partitions into one; real
    # partitions of a hot key are large and are not merged.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tagged = ranking._sorted_and_tagged(df, ["k"], [F.col("t").asc(), F.col("id").asc()])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    tasks = tagged.where("k = 1").select(ranking._PART).distinct().count()
    assert tasks > 1
    got = positions(df, [F.col("t").asc(), F.col("id").asc()], ["k"]).where("k = 1")
    assert sorted(r.position for r in got.collect()) == list(range(1, 1801))
