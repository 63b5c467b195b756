"""Running sums, ranks and the split over many ranges agree with pandas on whole tables."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from loanrisk import config
from loanrisk.operators import order_stats, split
from loanrisk.plans import queries as q


def test_running_totals_and_ranks_equal_pandas(spark):
    rows = q.prepared_table(spark, data_dir("sf0.01")).select(
        config.KEY, F.col("CODE_GENDER").alias("g"), F.col("CNT_CHILDREN").alias("v"), F.lit(2).cast("bigint").alias("n"))
    plain = rows.toPandas().sort_values(["g", "v", config.KEY])
    plain["cum"] = plain.groupby("g")["n"].cumsum()
    plain["rank"] = plain.groupby("g").cumcount() + 1
    plain["size"] = plain.groupby("g")["n"].transform("size")
    totals = order_stats.running_totals(rows, ["g"], "v", ["n"], [config.KEY])
    assert {r[config.KEY]: (r["cum_n"], r["total_n"]) for r in totals.collect()} == {
        k: (c, 2 * s) for k, c, s in zip(plain[config.KEY], plain["cum"], plain["size"])}
    ranks = order_stats.row_ranks(rows, ["g"], "v", [config.KEY])
    assert {r[config.KEY]: (r["_rank"], r["_group_size"]) for r in ranks.collect()} == {
        k: (c, s) for k, c, s in zip(plain[config.KEY], plain["rank"], plain["size"])}


def test_split_takes_the_first_of_each_class(spark):
    prepared = q.prepared_table(spark, data_dir("sf0.01"))
    parts = split.stratified_split(prepared).withColumn("h", F.xxhash64(F.lit(config.SPLIT_SEED), config.KEY)).toPandas()
    quotas = split.class_quotas(parts.groupby(config.TARGET).size().to_dict())
    for label, rows in parts.sort_values(["h", config.KEY]).groupby(config.TARGET):
        assert (rows["PART"] == ["validation"] * quotas[label] + ["train"] * (len(rows) - quotas[label])).all()
