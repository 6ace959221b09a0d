"""The published delay mart: reruns replace it, a stopped run leaves it alone, nothing is lost on the way."""

from __future__ import annotations

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from tarmac.operators import delay_mart, records
from tarmac.sources import tables
from tarmac.sources.published import last_publication, publish, read_published


def test_reruns_replace_the_facts(spark, sf001, tmp_path):
    folder = str(tmp_path / "mart")
    flights, corrections = tables.read_flights(spark, sf001), tables.read_table(spark, sf001, "flight_corrections")
    delay_mart.refresh_delay_mart(spark, flights, corrections, folder)
    first = rows_of(read_published(spark, folder, "facts").collect())
    delay_mart.refresh_delay_mart(spark, flights.unionByName(flights.limit(500)).repartition(5), corrections, folder)
    facts = read_published(spark, folder, "facts")
    assert rows_of(facts.collect()) == first
    assert last_publication(spark, folder)[0] == 2
    assert facts.where("flights != not_operated + clean + rejected").isEmpty()

    quarantine = read_published(spark, folder, "quarantine")
    assert quarantine.where(F.size("broken_rules") == 0).isEmpty()
    kinds = facts.agg(F.sum("rejected"), F.sum("flights")).first()
    assert quarantine.where("kind = 'rejected' and FL_DATE is not null").count() == kinds[0]
    undated = quarantine.where("FL_DATE is null").count()
    assert undated + kinds[1] == records.latest_flight_records(flights).count()


def test_a_stopped_run_leaves_the_old_tables(spark, tmp_path):
    folder = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError):
        read_published(spark, folder, "a")
    publish(spark, folder, {"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(5).select(F.raise_error(F.lit("stopped midway")).alias("id"))
    with pytest.raises(Exception, match="stopped midway"):
        publish(spark, folder, {"a": spark.range(9), "b": broken})
    assert read_published(spark, folder, "a").count() == 3
    publish(spark, folder, {"a": spark.range(2), "b": spark.range(1)})
    assert (read_published(spark, folder, "a").count(), read_published(spark, folder, "b").count()) == (2, 1)
