"""The command line, from its arguments to the written tables."""

import shutil
from datetime import timedelta

import pytest

from rowyard.cli import main, parse_arguments
from rowyard.cli.observe import MONITORS, REPORTS
from rowyard.cli.upkeep import BUILT_IN_ROUTES
from rowyard.sinks.warehouse import Warehouse
from rowyard.sources.tables import read_table
from tests.awkward_tables import CATALOG_TABLES
from tests.support import (
    BASE_TIMESTAMP,
    FileStreamSource,
    to_multiset,
    create_df,
    message,
    get_parquet_mtimes,
)


def count_stored_rows(spark, output):
    return Warehouse(spark, str(output), BUILT_IN_ROUTES).read().count()


def test_the_default_job_ticks_twice_a_second_for_a_day_and_flushes_every_five_minutes():
    options = parse_arguments(["--output", "somewhere"])
    assert options.name == "probe"
    assert options.tick_interval == timedelta(milliseconds=500)
    assert options.duration == timedelta(days=1)
    assert options.flush_interval == timedelta(minutes=5)


@pytest.mark.parametrize(
    "arguments",
    ["", "shared-key --output o", "probe --output o --tick-interval 0", "unknown"],
)
def test_missing_and_senseless_arguments_are_refused(arguments):
    with pytest.raises(SystemExit):
        parse_arguments(arguments.split())


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("shared-key --max-flush-bytes 1000000", 4),
        ("independent-keys", 4),
        ("decode --remember-for 3600", 2),
        ("tenants", 2),
        ("event-days", 2),
        ("cutover", 2),
        ("quota --quota 5", 1),
        ("key-history --assignments {folder}/keys", 1),
    ],
)
def test_message_jobs_drain_a_subscription_of_json_files(spark, tmp_path, job, rows):
    attributes = {"route_key": "1", "tenant": "acme"}
    delivery = message(1, publisher_id=1, payload=b'{"id":1}', attributes=attributes)
    create_df(spark, "inbound_messages", [delivery] * 2).write.json(f"{tmp_path}/in")
    create_df(
        spark, "key_assignments", [(1, 1, "2", delivery["publish_ts"])]
    ).write.parquet(f"{tmp_path}/keys")
    command = job + " --source {folder}/in --format json --output {folder}/out --drain"
    main(command.format(folder=tmp_path).split())
    assert count_stored_rows(spark, tmp_path / "out") == rows


@pytest.mark.parametrize(
    "job",
    [
        "backfill --source {data}/archive_lines.parquet",
        "keyed-rows --drain --source {data}/keyed_rows.*",
        "replay --source {data}/dead_letters.parquet",
        "configured --source {data}/keyed_rows.parquet --routes {data}/route_defs.parquet",
    ],
)
def test_jobs_on_other_tables_write_destinations(spark, tmp_path, awkward_dir, job):
    main([*job.format(data=awkward_dir).split(), "--output", str(tmp_path)])
    assert any(
        "_dataset=ALL_TEST" in str(path) for path in get_parquet_mtimes(tmp_path)
    )


def test_routed_events_can_be_looked_after(spark, tmp_path, awkward_dir, capsys):
    load = f"events --source {awkward_dir}/events.parquet"
    for job in (load, load, "repair", "reshard", "compact", "expire", "list-unused"):
        main([*job.split(), "--output", str(tmp_path)])
    printed = capsys.readouterr().out
    assert all(
        text in printed
        for text in ("Restored 0 rows", "Removed 0 rows", "_write=flush-")
    )
    assert (
        count_stored_rows(spark, tmp_path)
        == 4 * read_table(spark, awkward_dir, "events").count()
    )


@pytest.mark.parametrize("name", MONITORS)
def test_monitors_have_findings(spark, tmp_path, awkward_dir, name):
    monitor = MONITORS[name]
    table = f"{tmp_path}/table"
    findings = f"{tmp_path}/findings"
    command = f"watch-{name} --drain --source {awkward_dir}/{monitor.source}.* --output {table}"
    main(command.split() + (["--remember-for", "3600"] if monitor.remembers else []))
    main(f"findings {name} --source {table} --output {findings}".split())
    assert not spark.read.parquet(findings).isEmpty()


def test_the_parts_that_a_monitor_has_merged_are_listed_as_unused(
    spark, tmp_path, capsys
):
    inbox = FileStreamSource(spark, tmp_path, "inbound_messages")
    for number in range(2):
        inbox.deliver([message(number, publisher_id=1)])
        main(
            f"watch-sessions --drain --source {inbox.folder} --output {tmp_path}/table".split()
        )
    main(f"list-unused --monitor sessions --output {tmp_path}/table".split())
    assert capsys.readouterr().out.count("/_write=flush-") == 2


def test_tables_can_be_created_ahead(spark, tmp_path, awkward_dir):
    main(
        f"create-tables --source {awkward_dir}/catalog_tables.parquet --output {tmp_path}".split()
    )
    assert Warehouse(spark, str(tmp_path)).tables().count() == len(CATALOG_TABLES)


def test_a_report_is_written_for_the_given_instant(spark, tmp_path, awkward_dir):
    locations = f"--source {awkward_dir} --output {tmp_path}/report --at 2025-03-03"
    main(f"report read_complete_flushes {locations}".split())
    report = REPORTS["read_complete_flushes"]
    written = to_multiset(spark.read.parquet(f"{tmp_path}/report"))
    assert (
        written
        == to_multiset(report(spark, awkward_dir, at=BASE_TIMESTAMP))
        != to_multiset(report(spark, awkward_dir))
    )
    with pytest.raises(SystemExit, match="does not depend"):
        main(f"report reconcile_routes {locations}".split())
