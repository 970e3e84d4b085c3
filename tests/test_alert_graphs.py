import random
from collections import defaultdict
from itertools import combinations

from fleetgauge.operators import co_alerts
from fleetgauge.plans.alerts import alert_storms, co_alert_groups, root_cause_ranking
from tests.awkward import write_cpu_samples, write_data_dir
from tests.support import at, make_df, collect_rows


def make_alert_log(alert_times) -> list[tuple]:
    """Build alert records from (host, seconds) pairs, plus a few deliberately invalid records."""
    alert = '{"type":"THRESHOLD_BREACH","avg":90}'
    invalid_records = [
        (at(-60), None, alert),
        (at(-60), "broken", alert[:-1]),
        (at(-60), "broken", None),
    ]
    records = [
        (at(seconds), host, alert) for host, seconds in alert_times
    ] + invalid_records
    return [(0, offset, *record) for offset, record in enumerate(records)]


def test_co_alert_groups_match_brute_force(spark, tmp_path, small_limits):
    rng = random.Random(1)
    slots = {
        f"host-{i:03}": set(rng.sample(range(60), rng.randint(1, 3)))
        for i in range(150)
    }
    for host in rng.sample(sorted(slots), 50):
        slots[host].add(99)
    slots["chronic"] = set(range(50, 90))

    groups = {host: {host} for host in slots}
    for host_a, host_b in combinations(slots, 2):
        if len(slots[host_a] & slots[host_b]) >= 2:
            merged = groups[host_a] | groups[host_b]
            groups.update(dict.fromkeys(merged, merged))
    assert len({len(group) for group in groups.values()}) > 3

    # Each incident includes a duplicate of its first alert and a follow-up alert; neither starts a new incident.
    alert_times = [
        (host, 600 * slot + delay)
        for host in slots
        for slot in slots[host]
        for delay in (1, 1, 200)
    ]
    result = co_alert_groups(
        spark, write_data_dir(tmp_path, {"metric_alerts": make_alert_log(alert_times)})
    )
    assert collect_rows(result) == sorted(
        (host, min(group), len(group)) for host, group in groups.items()
    )


def test_connected_components_of_long_chain_star_and_self_loop(
    spark, session_option, small_limits
):
    session_option("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    chain = [(f"chain-{i}", f"chain-{i + 1}") for i in range(500)]
    star = [("star-hub", f"star-{i}") for i in range(300)]
    edges = make_df(
        spark,
        [*chain, *star, *star, ("pair-1", "pair-2"), ("pair-1", "pair-1")],
        "a string, b string",
    )
    components = defaultdict(list)
    for node, label in collect_rows(co_alerts.connected_components(edges)):
        components[label].append(node.split("-")[0])
    assert sorted(components.values()) == [
        ["chain"] * 501,
        ["pair"] * 2,
        ["star"] * 301,
    ]


def test_host_with_earliest_load_spike_and_alert_ranks_first_in_each_storm(
    spark, tmp_path
):
    rng = random.Random(2)
    hosts = [f"host-{i:02}" for i in range(30)]
    root_causes = {0: "host-17", 7200: "host-04"}
    alert_times, readings = [("unrelated", 3600)], []
    for start, root_cause in root_causes.items():
        onsets = {host: start + rng.uniform(10, 50) for host in hosts} | {
            root_cause: start - 40
        }
        # The "always busy" host alerts before the root cause, but its load never rises above its baseline.
        alert_times += [
            *onsets.items(),
            ("always busy", start - 50),
            ("no samples", start + 5),
        ]
        for second in range(start - 1200, start + 120, 20):
            readings += [
                (host, second, 95 if second >= onset - 5 else 30)
                for host, onset in onsets.items()
            ]
            readings.append(("always busy", second, 86))

    ranking = root_cause_ranking(
        spark,
        write_cpu_samples(
            tmp_path, readings, metric_alerts=make_alert_log(alert_times * 2)
        ),
    )
    assert collect_rows(
        ranking.filter("host_rank = 1"), "storm_start", "storm_hosts", "host"
    ) == [(at(start), 32, root_cause) for start, root_cause in root_causes.items()]
    assert collect_rows(ranking, "storm_start", "host_rank") == [
        (at(start), rank) for start in root_causes for rank in range(1, 33)
    ]


def test_telemetry_rankings_belong_to_storms_and_have_descending_scores(
    spark, data_dir
):
    storm_minutes = {
        minute
        for (minute,) in collect_rows(
            alert_storms(spark, data_dir).filter("is_storm"), "minute_start"
        )
    }
    scores_by_storm = defaultdict(list)
    for start, _, score in collect_rows(
        root_cause_ranking(spark, data_dir), "storm_start", "host_rank", "score"
    ):
        scores_by_storm[start].append(score)
    assert scores_by_storm and set(scores_by_storm) <= storm_minutes
    assert all(
        scores == sorted(scores, reverse=True) and 0 <= scores[-1] <= scores[0] <= 1
        for scores in scores_by_storm.values()
    )
