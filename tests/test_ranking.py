"""Label codes stay gapless and sorted when labels outnumber the sampled range boundaries."""

from pyspark.sql import functions as F

from pricelake.functions.ranking import dense_codes


def test_codes_equal_the_sorted_position(spark):
    for n, partitions in ((7_000, "8"), (100_000, "200")):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            labels = spark.range(n).select(F.concat(F.lit("city-"), F.md5(F.col("id").cast("string"))).alias("city"))
            codes = {r["city"]: r["code"] for r in dense_codes(labels.union(labels), "city").collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
        assert codes == {label: k for k, label in enumerate(sorted(codes))} and len(codes) == n
