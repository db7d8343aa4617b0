"""Test the join and grouping helpers shared by the operators."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from standledger.llm import frames, workers
from tests.compare import assert_same_rows


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_large_lookup_is_salted_and_matches_plain_join(
    spark, settings, monkeypatch, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 50)
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 2, nullif(id, 4)) AS key", "id AS salt"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS label")
    joined_df = frames.lookup(skewed_df, lookup_df, ["key"], spread_by="salt", how=how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(900).selectExpr("bigint(sqrt(id)) AS key", "id")

    def count_by_key(batch):
        yield pa.record_batch(batch["key"].value_counts().flatten(), ["key", "rows"])

    counts_df = frames.map_groups(
        df, "key", ["id"], count_by_key, "key long, rows long"
    )
    assert_same_rows(counts_df, [(key, 2 * key + 1) for key in range(30)])


@pytest.mark.parametrize(("chosen", "most"), [(None, 100), ("5m", 600)])
def test_map_batches_uses_small_batches_unless_size_is_configured(spark, chosen, most):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)

    def get_max_batch_size(batches):
        yield pa.record_batch({"rows": [max(map(len, batches))]})

    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    assert (
        most / 2
        < workers.map_batches(texts_df, get_max_batch_size, "rows long").first().rows
        < most
    )
