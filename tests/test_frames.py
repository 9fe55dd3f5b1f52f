from pyspark.sql import functions as F

from pricelab.operators.frames import asc_last, consecutive_index, merge_one_row, with_previous


def test_consecutive_index_is_a_permutation_in_order(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20011).alias("k"), F.col("id").alias("v")).repartition(7)
    out = consecutive_index(df, [F.col("k").asc(), F.col("v").asc()], name="i", partitions=5)
    rows = out.orderBy("i").collect()
    assert [r.i for r in rows] == list(range(1, 20001))
    keys = [(r.k, r.v) for r in rows]
    assert keys == sorted(keys)
    # Reading the result twice gives the same numbering.
    again = {(r.k, r.v): r.i for r in out.collect()}
    assert all(again[(r.k, r.v)] == r.i for r in rows)


def test_consecutive_index_nulls_last_and_start(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "s string")
    out = consecutive_index(df, asc_last("s"), name="i", start=0)
    assert [(r.s, r.i) for r in out.orderBy("i").collect()] == [("a", 0), ("b", 1), (None, 2)]


def test_merge_one_row(spark):
    a = spark.range(3).agg(F.count(F.lit(1)).alias("n"))
    b = spark.range(3).agg(F.max("id").alias("m"))
    assert merge_one_row(a, b).first().asDict() == {"n": 3, "m": 2}


def test_a_frequent_key_spreads_over_tasks(spark):
    rows = spark.range(20000).select(F.when(F.col("id") % 10 < 8, "gold").otherwise("corn").alias("s"), "id")
    out = consecutive_index(rows, asc_last("s", "id"), name="i", partitions=8)
    most = out.where("s = 'gold'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most < 6000
    assert "Window" not in out._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]


def test_previous_rows_across_tasks(spark):
    rows = [(None if i % 50 == 0 else "many" if i % 3 else str(i % 7), i * 7919 % 4001) for i in range(4001)]
    found = with_previous(spark.createDataFrame(rows, "k string, v int"), ["k"], ["v"], ["v"]).collect()
    want, last = {}, {}
    for k, v in sorted(rows, key=lambda r: r[1]):
        want[k, v] = last.get(k)
        last[k] = v
    assert {(r.k, r.v): r._previous and r._previous.v for r in found} == want
