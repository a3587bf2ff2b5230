"""Deliveries taken in one by one against the cleaning of all rows at once."""

import pytest
from pyspark.sql import functions as F

from footfall.plans import jobs
from footfall.plans.refresh import DemandStore, demand_refresh_job, split_at_midpoint
from footfall.sources import tables
from tests.fixtures import business_line, review, write_inputs


def counts(df):
    return {(r.business_id, r.date): r.daily_review_count for r in df.collect()}


def write_half(folder, lines, feed, first):
    """Write one delivery, or both, as inputs of their own."""
    half = (lambda rows, key: split_at_midpoint(rows, key)[0]) if first else (lambda rows, key: rows)
    half(lines, "line_no").write.parquet(f"{folder}/business_lines.parquet")
    half(feed, "file_pos").write.parquet(f"{folder}/review_feed.parquet")
    return folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changes_lead_from_the_first_delivery_to_both(spark, data_root, scratch_dir, name):
    folder = f"{data_root}/{name}"
    early = write_half(scratch_dir, tables.business_lines(spark, folder), tables.review_feed(spark, folder), first=True)
    before, after = counts(jobs.daily_review_counts(spark, early)), counts(jobs.daily_review_counts(spark, folder))
    got = {(r.business_id, r.date): (r.count_before, r.count_after, r.change) for r in demand_refresh_job(spark, folder).collect()}
    keys = {k for k in before | after if before.get(k, 0) != after.get(k, 0)}
    assert got == {k: (before.get(k, 0), after.get(k, 0), after.get(k, 0) - before.get(k, 0)) for k in keys}
    assert got


def test_a_store_is_continued_and_repeats_change_nothing(spark, scratch_dir):
    lines = [business_line("a"), business_line("b"), business_line("c", city="Camden")]
    reviews = [review(f"a{i}", "a", f"2015-01-{i % 5 + 1:02} 10:00:00", i) for i in range(9)]  # one short of the threshold
    reviews += [review(f"b{i}", "b", "2016-03-01 09:00:00", 20 + i) for i in range(12)]
    reviews += [review("a1", "a", "2017-01-01 00:00:00", 40),  # later delivery of a counted review
                review("out", "a", "2011-01-01 00:00:00", 41), review("bad", "c", "not a date", 42)]
    write_inputs(scratch_dir, lines, reviews)
    all_lines, feed = tables.business_lines(spark, scratch_dir), tables.review_feed(spark, scratch_dir)
    path = f"{scratch_dir}/demand"
    first = DemandStore(spark, path).deliver(all_lines.where("line_no = 1"), feed)
    assert first.count() == 0  # b is not listed yet, a is not active
    second = DemandStore(spark, path).deliver(all_lines, feed.where("file_pos > 100"))
    assert [(r.business_id, r.count_before, r.count_after) for r in second.collect()] == [("b", 0, 12)]
    late = feed.where("file_pos = 41").withColumn("date", F.lit("2018-05-05 12:00:00")).withColumn("file_pos", F.lit(50).cast("long"))
    third = DemandStore(spark, path).deliver(all_lines.limit(0), late)
    assert sum(r.change for r in third.collect()) == 10 and third.where("count_before <> 0").count() == 0
    stored = counts(DemandStore(spark, path).daily_demand())
    assert sum(stored.values()) == 22
    for again in (feed, late):
        assert DemandStore(spark, path).deliver(all_lines, again).count() == 0
    assert counts(DemandStore(spark, path).daily_demand()) == stored
    with pytest.raises(ValueError, match="does not parse"):
        DemandStore(spark, path).deliver(all_lines, feed.where("review_id = 'bad'").withColumn("business_id", F.lit("a")))
    assert counts(DemandStore(spark, path).daily_demand()) == stored  # a failed delivery leaves nothing behind
