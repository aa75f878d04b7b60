"""The command-line entry runs a report and the load job."""

from __future__ import annotations

from roomrates.__main__ import main
from roomrates.plans import reports


def test_report_command_writes_the_report(spark, small_dir, scratch):
    assert main(["report", "cluster_summary", "--input", small_dir, "--output", f"{scratch}/summary"]) == 0
    written = spark.read.parquet(f"{scratch}/summary")
    assert sorted(written.collect()) == sorted(reports.cluster_summary(spark, small_dir).collect())


def test_ingest_command_loads_every_table(spark, small_dir, scratch, capsys):
    assert main(["ingest", "--input", small_dir, "--output", f"{scratch}/typed", "--format", "parquet"]) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    assert {line[0]: line[1] for line in lines} == {t: "written" for t in ("products", "bookings", "buildings", "prices")}
    assert spark.read.parquet(f"{scratch}/typed/bookings").count() == int(dict((l[0], l[2]) for l in lines)["bookings"])
