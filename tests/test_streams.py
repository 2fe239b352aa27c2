import datetime as dt
import os
import shutil

import duckdb
import pytest
from tidemark.streaming.ratings import run_rating_dedup


def _split_ratings(tables_dir, folder, parts=4):
    """Cut the rating table into ``parts`` files by arrival time, repeats kept."""
    os.makedirs(folder)
    con = duckdb.connect()
    src = os.path.join(tables_dir, "ratings.parquet")
    edges = con.execute(
        f"SELECT quantile_disc(received_at, [{', '.join(str(i / parts) for i in range(1, parts))}]) FROM '{src}'"
    ).fetchone()[0]
    bounds = ["TIMESTAMP '1900-01-01'"] + [f"TIMESTAMP '{e}'" for e in edges] + ["TIMESTAMP '2999-01-01'"]
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        con.execute(
            f"COPY (SELECT * FROM '{src}' WHERE received_at >= {bounds[i]} AND received_at < {bounds[i + 1]}) "
            f"TO '{path}' (FORMAT parquet)"
        )
        files.append(path)
    return files


def test_repeats_and_first_copies_may_arrive_at_any_time(spark, scratch):
    """Ratings made up for the test: old ones that first arrive last, and copies that lie months apart."""
    schema = "user_id long, film_id long, rating double, rated_at timestamp_ntz, received_at timestamp_ntz, channel string"
    days = [dt.datetime(2025, month, 1) for month in (6, 1, 6, 1, 3)]
    source, target = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    for day in days:
        rows = [(1, 2, 3.0, day, day, None), (1, 2, 9.0, day, day, "web"), (1, 2, 3.0, day, day, None)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        got = run_rating_dedup(spark, source, target, max_files=1)
    assert sorted(r.received_at for r in got.collect()) == sorted(set(days))
    assert spark.read.parquet(f"{target}/quarantine").where("reason = 'rating out of range'").count() == len(days)


def test_streams_keep_their_state_on_disk(spark, small_dir, scratch):
    from tidemark.streaming.changelog import write_changes, write_final
    from tidemark.streaming.ratings import rating_stream

    provider = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(provider)
    spark.conf.set(provider, in_memory)
    try:
        ratings = rating_stream(spark, f"{small_dir}/ratings.parquet")
        distinct = ratings.select("user_id", "film_id").dropDuplicates()
        for query in (write_changes(distinct, f"{scratch}/a"), write_final(distinct, f"{scratch}/b")):
            query.awaitTermination()
            assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
        assert spark.conf.get(provider) == in_memory
    finally:
        spark.conf.set(provider, before)
