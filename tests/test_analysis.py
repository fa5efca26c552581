"""Test approximations against exact results and models against held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import avg, coalesce, col, concat, expr, lit, upper, when

from rowyard.analysis import balancing, causes, sketches, templates, volume
from rowyard.analysis.chains import trace_chains
from rowyard.audits.keyed import sample_destinations, sample_rows_per_destination
from rowyard.functions.keys import KEYS
from rowyard.operators.intermediate import MAX_BROADCAST_BYTES
from rowyard.plans.keyed_rows import write_with_rejects
from rowyard.session import temporary_settings
from rowyard.sources.tables import read_table
from tests.support import at, to_multiset, create_df, message, collect_records

ROUTE_KEY_OR_INVALID_SQL = """
    if(regexp_full_match(attributes['route_key'], '[1-9]|10'), attributes['route_key'], 'invalid')
"""


def test_approx_distinct_publishers_is_within_five_percent(spark, run_sql, data_dir):
    exact = run_sql(
        f"""
        SELECT coalesce(key, 'all'), coalesce(day, 'all'), count(DISTINCT publisher_id), count(*)
        FROM (SELECT {ROUTE_KEY_OR_INVALID_SQL} AS key, publish_ts::DATE::VARCHAR AS day, publisher_id
              FROM inbound_messages WHERE publisher_id IS NOT NULL)
        GROUP BY CUBE (key, day) HAVING count(*) > 0
        """,
        data_dir,
    )
    estimates = sorted(
        to_multiset(sketches.approx_distinct_publishers(spark, data_dir)).elements()
    )
    for estimate, expected in zip(estimates, sorted(to_multiset(exact)), strict=True):
        assert (estimate[:2], estimate[3]) == (expected[:2], expected[3])
        assert abs(estimate[2] - expected[2]) <= max(2, 0.05 * expected[2])


def test_distinct_publishers_is_accurate_beyond_sketch_size(spark):
    messages_df = spark.range(300_000).selectExpr(
        "id AS publisher_id",
        "timestamp_seconds(id) AS publish_ts",
        "map('', '') AS attributes",
    )
    for row in collect_records(sketches.distinct_publishers(messages_df)):
        assert row["publishers"] == pytest.approx(row["deliveries"], rel=0.05)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, run_sql, data_dir
):
    exact = run_sql(
        f"""
        SELECT {ROUTE_KEY_OR_INVALID_SQL}, list_sort(list(epoch_us(publish_ts) - epoch_us(event_ts)))
        FROM inbound_messages WHERE event_ts IS NOT NULL GROUP BY ALL
        """,
        data_dir,
    )
    delays_by_key = dict(to_multiset(exact).keys())
    estimates = collect_records(sketches.approx_delay_quantiles(spark, data_dir))
    assert sorted(row["route_key"] for row in estimates) == sorted(delays_by_key)
    for row in estimates:
        delays = delays_by_key[row["route_key"]]
        assert row["deliveries"] == len(delays)
        tolerance = 0.002 * len(delays) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(delays, row[name]) + 1
            max_rank = bisect_right(delays, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )


def test_samples_are_uniform_and_independent_of_partitioning(spark, data_dir):
    populations = defaultdict(list)
    for row in collect_records(
        write_with_rejects(spark, data_dir).filter("status = 'written'")
    ):
        populations[row["dataset"]].append(row["row_id"])
    sample_df = sample_rows_per_destination(spark, data_dir)
    sampled_rows = collect_records(sample_df)
    assert {row["dataset"] for row in sampled_rows} == set(populations)
    for dataset, row_ids in populations.items():
        dataset_rows = [row for row in sampled_rows if row["dataset"] == dataset]
        size = min(100, len(row_ids))
        assert sorted(row["sample_no"] for row in dataset_rows) == list(
            range(1, size + 1)
        )
        assert {row["population"] for row in dataset_rows} == {len(row_ids)}
        sampled_ids = {row["row_id"] for row in dataset_rows}
        assert len(sampled_ids) == size and sampled_ids <= set(row_ids)
        assert (
            abs(len(sampled_ids & set(sorted(row_ids)[: len(row_ids) // 2])) - size / 2)
            <= 25
        )
    repartitioned_df = read_table(spark, data_dir, "keyed_rows").repartition(5)
    assert to_multiset(sample_destinations(repartitioned_df)) == to_multiset(sample_df)


def assert_balanced(assignments):
    counts_by_key = defaultdict(list)
    for row in assignments:
        counts_by_key[row["route_key"]].append(row["messages"])
    assert set(counts_by_key) <= set(KEYS)
    assert all(
        row["key_load"] == sum(counts_by_key[row["route_key"]]) for row in assignments
    )
    mean_load = sum(row["messages"] for row in assignments) / 10
    assert all(
        sum(counts) - min(counts) <= 1.01 * mean_load
        for counts in counts_by_key.values()
    )


def test_publishers_are_balanced_across_keys(spark, run_sql, data_dir):
    assignments_df = balancing.balance_publishers_over_keys(spark, data_dir)
    expected = run_sql(
        "SELECT publisher_id, count(DISTINCT message_id) FROM inbound_messages "
        "WHERE publisher_id IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    assert to_multiset(
        assignments_df.select("publisher_id", "messages")
    ) == to_multiset(expected)
    assert_balanced(collect_records(assignments_df))


@pytest.mark.parametrize(
    "publisher",
    [
        "id % 1000",
        "id % 1001",
        "if(id % 3 = 0, -1, id % 5000)",
        "bigint(pow(id, 0.75))",
    ],
)
def test_balancing_many_publishers_is_independent_of_partitioning(spark, publisher):
    def compute_assignments(num_partitions):
        messages_df = spark.range(0, 30_000, 1, num_partitions)
        return balancing.balance_publishers(
            messages_df.selectExpr("id AS message_id", f"{publisher} AS publisher_id")
        )

    baseline_df = compute_assignments(1)
    assert sum(row["messages"] for row in collect_records(baseline_df)) == 30_000
    assert_balanced(collect_records(baseline_df))
    assert to_multiset(baseline_df) == to_multiset(compute_assignments(7))


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(
    spark, run_sql, data_dir
):
    hourly = run_sql(
        "SELECT attributes['route_key'], date_trunc('hour', publish_ts), "
        "count(DISTINCT message_id) FROM inbound_messages GROUP BY ALL",
        data_dir,
    )
    counts = Counter({row[:2]: row[2] for row in to_multiset(hourly)})
    forecast = list(to_multiset(volume.forecast_key_volume(spark, data_dir)).elements())
    assert to_multiset(row[:2] for row in forecast) == to_multiset(
        (key, at(days=6, hours=hour)) for key in KEYS for hour in range(24)
    )
    error = naive_error = 0
    for key, hour, actual, predicted in forecast:
        assert actual == counts[key, hour] and predicted >= 0
        mean = sum(counts[key, hour - timedelta(days=days)] for days in range(1, 7)) / 6
        error = error + abs(predicted - actual)
        naive_error = naive_error + abs(mean - actual)
    assert error <= 1.1 * naive_error


def test_forecast_has_no_data_leakage_from_target_day(spark, sample_dir):
    messages_df = read_table(spark, sample_dir, "inbound_messages")
    sunday = at(days=6)
    history_only_df = volume.forecast_volume(
        messages_df.filter(col("publish_ts") < sunday), sunday.date()
    )
    full_data_df = volume.forecast_volume(messages_df, sunday.date())
    assert to_multiset(history_only_df.drop("actual")) == to_multiset(
        full_data_df.drop("actual")
    )


def test_chains_are_unchanged_when_only_later_iterations_can_broadcast(
    spark, awkward_dir
):
    dead_letters_df = read_table(spark, awkward_dir, "dead_letters")
    expected = to_multiset(trace_chains(dead_letters_df))
    with temporary_settings(spark, {MAX_BROADCAST_BYTES: "4000"}):
        assert to_multiset(trace_chains(dead_letters_df)) == expected


def test_every_dead_letter_is_assigned_a_cause_from_training_set(spark, data_dir):
    dead_letters_df = read_table(spark, data_dir, "dead_letters")
    dead_letters = {row["letter_id"]: row for row in collect_records(dead_letters_df)}
    predictions = collect_records(causes.classify_dead_letters(spark, data_dir))
    assert sorted(row["letter_id"] for row in predictions) == sorted(dead_letters)
    train_labels = {
        dead_letters[row["letter_id"]]["cause"]
        for row in predictions
        if row["subset"] == "train"
    }
    for row in predictions:
        dead_letter = dead_letters[row["letter_id"]]
        labelled_subset = "train" if dead_letter["failed_ts"] < at(days=5) else "test"
        assert row["subset"] == (
            "unlabelled" if dead_letter["cause"] is None else labelled_subset
        )
        assert row["predicted_cause"] in train_labels


def test_classifier_is_accurate_on_holdout_and_ignores_case_and_test_labels(
    spark, sample_dir
):
    dead_letters_df = read_table(spark, sample_dir, "dead_letters")
    predictions_df = causes.classify(dead_letters_df)
    with_text_df = dead_letters_df.dropna(subset="error_text")
    holdout_df = predictions_df.filter("subset = 'test'").join(
        with_text_df, "letter_id"
    )
    assert holdout_df.agg(avg(expr("int(cause = predicted_cause)"))).first()[0] >= 0.8

    corrupted_label = when(col("failed_ts") >= at(days=5), concat("cause", lit("?")))
    perturbed_df = dead_letters_df.withColumns(
        {"error_text": upper("error_text"), "cause": coalesce(corrupted_label, "cause")}
    )
    assert to_multiset(causes.classify(perturbed_df)) == to_multiset(predictions_df)


def test_predicted_cause_is_null_without_labels(spark):
    dead_letters_df = create_df(
        spark, "dead_letters", [{"letter_id": 1, "failed_ts": at(), "error_text": "x"}]
    )
    assert to_multiset(causes.classify(dead_letters_df)) == {(1, "unlabelled", None): 1}


def test_templates_cover_all_dead_letters(spark, data_dir):
    template_rows = collect_records(templates.group_error_templates(spark, data_dir))
    assert (
        len({row["template_id"] for row in template_rows}) == len(template_rows) <= 30
    )
    dead_letters_df = read_table(spark, data_dir, "dead_letters")
    assert sum(row["letters"] for row in template_rows) == dead_letters_df.count()


def test_templates_are_recovered_from_generated_errors(spark):
    # Synthetic errors. The last two differ in one token, with too few variants to be a wildcard.
    rng = random.Random(4)
    values_by_template = {
        "host * is down": ["ash", "birch", "cedar", "elm", "fir"],
        "value * does not fit": ["12", "'a b'", "null", "", "x_1"],
        "gave up after * tries": ["3", "10"],
        "the disk is full": [""],
        "the disk is slow": [""],
    }
    sampled = [rng.choice(list(values_by_template)) for _ in range(400)]
    dead_letters = [
        {
            "letter_id": i,
            "failed_ts": at(minutes=i),
            "error_text": template.replace(
                "*", rng.choice(values_by_template[template])
            )
            + rng.choice(["", "\n  at a.b:1" * 500]),
        }
        for i, template in enumerate(sampled)
    ]
    templates_df = templates.error_templates(
        create_df(spark, "dead_letters", dead_letters)
    )
    assert to_multiset(
        templates_df.select("template", "letters", "first_seen")
    ) == to_multiset(
        (template, sampled.count(template), at(minutes=sampled.index(template)))
        for template in values_by_template
    )


def test_errors_with_two_variable_tokens_share_one_template(spark):
    names = ["".join(chars) for chars in product("bcdfg", "aeio")]
    texts = (
        f"user {user} may not write to table {table}s"
        for user, table in product(names, names)
    )
    dead_letters = [
        {"letter_id": i, "failed_ts": at(), "error_text": text}
        for i, text in enumerate(texts)
    ]
    templates_df = templates.error_templates(
        create_df(spark, "dead_letters", dead_letters)
    )
    assert to_multiset(templates_df.select("template", "letters")) == {
        ("user * may not write to table *", 400): 1
    }


def test_classifier_distinguishes_hundreds_of_causes(spark):
    labels = ["".join(chars) for chars in product("bcdfg", "aeio", "klmnp", "aeio")]
    dead_letters = [
        {
            "letter_id": i,
            "failed_ts": at(days=days),
            "error_text": f"the write failed with {label}",
            "cause": label,
        }
        for i, (label, days) in enumerate(product(labels, (0, 1, 2, 6)))
    ]
    holdout_df = causes.classify(create_df(spark, "dead_letters", dead_letters)).filter(
        "subset = 'test'"
    )
    expected = [(row["letter_id"], row["cause"]) for row in dead_letters[3::4]]
    assert to_multiset(
        holdout_df.select("letter_id", "predicted_cause")
    ) == to_multiset(expected)


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_forecast_is_robust_to_spikes_and_noisy_keys(spark, seed):
    rng, counts = random.Random(seed), {}
    for key, day, hour in product(range(1, 11), range(7), range(24)):
        pattern_count = (6 if (hour < 12) == key % 2 else 2) + 60 * (
            (day, hour) == (2, 5)
        )
        counts[key, day, hour] = (
            rng.choice([0, 0, 0, 1, 2, 15]) if seed else pattern_count
        )
    buckets = (bucket for bucket, count in counts.items() for _ in range(count))
    rows = [
        message(
            i, publish_ts=at(days=day, hours=hour), attributes={"route_key": str(key)}
        )
        for i, (key, day, hour) in enumerate(buckets)
    ]
    forecast_df = volume.forecast_volume(
        create_df(spark, "inbound_messages", rows), at(days=6).date()
    )
    naive_error = sum(
        abs(counts[key, 6, hour] - sum(counts[key, day, hour] for day in range(6)) / 6)
        for key, hour in product(range(1, 11), range(24))
    )
    error = sum(
        abs(row["actual"] - row["forecast"]) for row in collect_records(forecast_df)
    )
    assert error <= 1.1 * naive_error
