"""Streaming jobs agree with batch computations and survive a restart."""

from __future__ import annotations

import os


def _folder(data_root):
    return os.path.join(data_root, "odd")


def test_leftover_staging_folder_is_not_read(spark, scratch):
    from vecclass.sources.sinks import commit_folder

    out = os.path.join(scratch, "published")
    os.makedirs(os.path.join(out, "_staging-batch_id-1-0123abcd"))
    rows = spark.createDataFrame([(1, "a")], "event_id long, prediction string")
    rows.write.parquet(os.path.join(out, "_staging-batch_id-1-0123abcd", "data"))
    commit_folder(spark, os.path.join(out, "batch_id=0"), lambda p: rows.write.parquet(p))
    assert spark.read.parquet(out).count() == 1
