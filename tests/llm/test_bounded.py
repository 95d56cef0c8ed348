"""Tests for filtering wide rows by id, with and without a broadcast join."""

import pytest

from tests.support import assert_same_rows, make_df
from yardmart.llm import bounded
from yardmart.runtime import session_settings

NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_bitmap_filter_matches_regular_join(spark, monkeypatch, how, broadcast_rows):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", broadcast_rows)
    filter_ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 63, 64, 2**63 - 1, None]
    keys = [*filter_ids, *range(-70, 70), 2**63 - 2]
    df = make_df("key long, word string, bits int", [(key, "clash", 0) for key in keys])
    ids_df = make_df("id long", [(key,) for key in filter_ids])
    with session_settings(spark, NO_AUTOMATIC_BROADCASTS):
        filtered_df = bounded.filter_by_ids(df, "key", ids_df, how)
        assert_same_rows(filtered_df, df.join(ids_df, df["key"] == ids_df["id"], how))


def test_consecutive_ids_share_bitmap_rows_and_avoid_shuffle(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 10)
    with session_settings(spark, NO_AUTOMATIC_BROADCASTS):
        filtered_df = bounded.filter_by_ids(
            spark.range(1000), "id", spark.range(640), "anti"
        )
        assert (
            "hashpartitioning"
            not in filtered_df._jdf.queryExecution().executedPlan().toString()
        )
        assert filtered_df.count() == 360
