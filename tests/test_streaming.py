"""Streams whose rows arrive late, twice or nearly equal."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from hedonic.streaming import jobs

DAY = datetime(2025, 3, 3, 12)
HEADER = "surface,bedrooms,bathrooms,year_built,city,kind,garage,garden,distance_km,price"


def deliver(spark, batches, schema, folder, start):
    """Write one file after the other and let the stream take in each before the next."""
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{folder}/source")
        start(spark.readStream.schema(schema).parquet(f"{folder}/source")).awaitTermination()


def test_lines_wait_for_their_header(spark, tmp_path):
    line = "50,2,1,1990,Aix,flat,yes,no,1.5,"
    batches = [[(2, "a.csv", 2, DAY, line + "100"), (12, "lost.csv", 2, DAY, line + "5")],
               [(1, "a.csv", 1, DAY, HEADER), (3, "a.csv", 3, DAY, line + "200")], [(4, "a.csv", 4, DAY, line + "300")]]
    deliver(spark, batches, "line_id long, file_name string, line_no long, received_at timestamp, line string", tmp_path,
            lambda s: jobs.ingest_listing_stream(s, f"{tmp_path}/out", f"{tmp_path}/progress"))
    jobs.finish_ingest(spark, f"{tmp_path}/out")
    found = spark.read.parquet(f"{tmp_path}/out/listings").collect()
    assert sorted((r.line_no, r.price) for r in found) == [(2, 100), (3, 200), (4, 300)]
    assert [(r.file_name, r.reason) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == [("lost.csv", "bad_header")]


def test_changes_delivered_again_in_a_later_batch_count_once(spark, tmp_path):
    base = spark.createDataFrame([(1, 100, 50.0, "Aix"), (2, 100, 60.0, "Aix")], "dwelling_id long, price long, surface double, city string")
    towns = spark.createDataFrame([(1, "Aix", "south", [], 1)], "town_id long, name string, region string, aliases array<string>, population long")
    late = DAY + timedelta(days=1)
    change, unknown = (7, 1, DAY, DAY, "update", 120, None, None), (8, 99, DAY, DAY, "update", 5, None, None)
    batches = [[change, unknown, (9, 1, late, DAY, "update", 130, None, None)], [change, unknown, (10, 2, DAY, DAY, "delete", None, None, None)]]
    deliver(spark, batches, "update_id long, dwelling_id long, changed_at timestamp, received_at timestamp, op string, price long, "
                            "surface double, city string", tmp_path,
            lambda s: jobs.apply_updates_stream(s, base, towns, f"{tmp_path}/out", f"{tmp_path}/progress"))
    assert [(r.dwelling_id, r.price, r.last_changed_at) for r in jobs.current_listings(spark, base, f"{tmp_path}/out").collect()] == [(1, 130, late)]
    assert [r.update_id for r in spark.read.parquet(f"{tmp_path}/out/unknown_updates").collect()] == [8]


def test_rows_a_microsecond_apart_are_no_repeats(spark, tmp_path):
    towns = spark.createDataFrame([(1, "Aix", "south", [], 1)], "town_id long, name string, region string, aliases array<string>, population long")
    rows = [(1, DAY, DAY, "Aix", 100), (1, DAY + timedelta(microseconds=1), DAY, "Aix", 100)]
    deliver(spark, [rows, rows[:1]], "dwelling_id long, listed_at timestamp, ingested_at timestamp, city string, price long", tmp_path,
            lambda s: jobs.price_index_stream(s, towns, f"{tmp_path}/out", f"{tmp_path}/progress"))
    assert [(r.city, r.n, r.mean_price) for r in jobs.price_index(spark, f"{tmp_path}/out").collect()] == [("Aix", 2, 100.0)]


def test_largest_listing_time_before_each_arrival(spark):
    rng = random.Random(5)
    rows = [(DAY + timedelta(seconds=rng.randrange(400)), DAY + timedelta(hours=rng.randrange(900))) for _ in range(300)]
    found = jobs.listed_before(spark.createDataFrame(rows, "ingested_at timestamp, listed_at timestamp").repartition(3)).collect()
    assert len(found) == len({at for at, _ in rows})
    for r in found:
        past = [listed for at, listed in rows if at < r.ingested_at]
        assert r["__before"] == (round(max(past).replace(tzinfo=timezone.utc).timestamp() * 1e6) if past else None)


def test_price_index_sorts_few_rows_in_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 10, raising=False)
    towns = spark.createDataFrame([(1, "Aix", "south", [], 1)], "town_id long, name string, region string, aliases array<string>, population long")
    rows = [(i, DAY, DAY + timedelta(minutes=i), "Aix", 100) for i in range(200)]
    deliver(spark, [rows + rows[:50]], "dwelling_id long, listed_at timestamp, ingested_at timestamp, city string, price long", tmp_path,
            lambda s: jobs.price_index_stream(s, towns, f"{tmp_path}/out", f"{tmp_path}/progress"))
    assert [r.n for r in jobs.price_index(spark, f"{tmp_path}/out").collect()] == [200]
    assert len(list(tmp_path.glob("out/seen/v=0/*.parquet"))) > 10  # one for each task that held rows
