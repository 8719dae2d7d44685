from pyspark.sql import functions as F

from feedlens.operators.joins import frequent_keys, join_to_one


def test_frequent_keys_are_spread(spark):
    many = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key"), F.col("id").alias("row"))
    one = spark.range(0, 3000, 2).select(F.col("id").alias("key"), (F.col("id") * 10).alias("value")).unionByName(
        spark.createDataFrame([(7, 70)], "key long, value long"))
    frequent = frequent_keys(many.groupBy("key").agg(F.count(F.lit(1)).alias("n")), ["key"], 3000)
    assert [r.key for r in frequent.collect()] == [7]  # 1,001 rows
    for how in ("inner", "left"):
        got = join_to_one(many, one, ["key"], frequent, how)
        assert got.columns == ["key", "row", "value"]
        assert sorted(map(str, got.collect())) == sorted(map(str, many.join(one, "key", how).collect()))
