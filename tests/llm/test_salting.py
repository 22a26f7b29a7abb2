from pyspark.sql.functions import spark_partition_id

from factorloom.llm.salting import SkewedKeys
from factorloom.llm.workspace import Workspace


def test_salted_join_spreads_hot_key_and_matches_plain_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 4 > 0, 7, nullif(id, 8)) AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id div 2 AS key", "id AS fact")
    with Workspace(spark) as workspace:
        joined_df = SkewedKeys(skewed_df.select("key"), workspace).join(
            skewed_df, lookup_df, ["key"], "id"
        )
        assert sorted(joined_df.collect()) == sorted(
            skewed_df.join(lookup_df, "key").collect()
        )
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
