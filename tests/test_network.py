import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetbar.operators import network, parse
from fleetbar.plans.network import primary_rates
from tests.conftest import at, captures_df, rows_of

MIB = 1048576


def counters(spark, samples, host=7, iface="eth0", step=3):
    rows = [(i + 1, host, at(i * step), iface, rx * MIB, tx * MIB) for i, (rx, tx) in enumerate(samples)]
    return spark.createDataFrame(rows, "capture_id long, host_id long, ts timestamp, iface string, "
                                       "rx_bytes long, tx_bytes long")


def test_rates_skip_first_and_resets(spark):
    c = counters(spark, [(0, 0), (6, 3), (1, 4), (4, 10), (4, 10)])
    got = rows_of(network.counter_rate(c), "capture_id", "rx_rate", "tx_rate", "total_rate")
    assert got == [(2, 2.0, 1.0, 3.0), (4, 1.0, 2.0, 3.0), (5, 0.0, 0.0, 0.0)]
    mb = rows_of(network.counter_rate(c, unit="Mb"), "rx_rate", "tx_rate")
    assert mb == [(0.0, 0.0), (8.0, 16.0), (16.0, 8.0)]
    with pytest.raises(ValueError):
        network.counter_rate(c, unit="mb")


def test_rates_across_bucket_boundaries_equal_a_plain_lag(spark):
    # Samples every 7 minutes with 10-minute buckets: most neighbours sit in different buckets.
    import random
    rnd = random.Random(5)
    rows, rx, tx = [], 0, 0
    for i in range(200):
        if rnd.random() < 0.05:
            rx, tx = 0, 0
        rx += rnd.randint(0, 10)
        tx += rnd.randint(0, 10)
        rows.append((i + 1, 1 + i % 2, at(420 * (i // 2)), "eth0", rx, tx))
    rows.append(rows[10])  # a repeated delivery
    df = spark.createDataFrame(rows, "capture_id long, host_id long, ts timestamp, iface string, rx_bytes long, tx_bytes long")
    got = network.counter_rate(df, unit="KB", bucket_seconds=600).toPandas()
    pdf = pd.DataFrame(rows[:-1], columns=["capture_id", "host_id", "ts", "iface", "rx", "tx"])
    pdf = pdf.sort_values(["host_id", "ts", "capture_id"])
    pdf["drx"] = pdf.groupby("host_id")["rx"].diff()
    pdf["dtx"] = pdf.groupby("host_id")["tx"].diff()
    pdf["el"] = pdf.groupby("host_id")["ts"].diff().dt.total_seconds()
    want = pdf[(pdf.drx >= 0) & (pdf.dtx >= 0) & (pdf.el > 0)]
    assert sorted(got.capture_id) == sorted(want.capture_id)
    g = got.set_index("capture_id").sort_index()
    w = want.set_index("capture_id").sort_index()
    assert ((g.rx_rate - w.drx / 1024 / w.el).abs() < 1e-9).all()


def test_interval_divisor_keeps_zero_elapsed(spark):
    rows = [(1, 7, at(0), "eth0", 0, 0), (2, 7, at(0), "eth0", 3 * MIB, 0), (3, 7, at(3), "eth0", 6 * MIB, 0)]
    df = spark.createDataFrame(rows, "capture_id long, host_id long, ts timestamp, iface string, rx_bytes long, tx_bytes long")
    assert rows_of(network.counter_rate(df), "capture_id") == [(3,)]
    assert rows_of(network.counter_rate(df, interval_s=3), "capture_id", "rx_rate") == [(2, 1.0), (3, 1.0)]


def test_primary_interface_and_inventory(spark):
    net = "h1\nh2\n  eth0: 1 0 0 0 0 0 0 0 2 0\n wlan0: 3 0 0 0 0 0 0 0 4 0\n"
    c = captures_df(spark, [
        (1, 7, 0, "net_dev", net), (2, 7, 3, "net_dev", net),
        (3, 7, 1, "routes", "default via 10.0.0.1 dev wlan0 proto dhcp\n"),
        (4, 7, 2, "routes", "default via 10.0.0.1 dev eth0\ndefault via 10.0.0.2 dev wlan0\n"),
        (5, 8, 0, "net_dev", net), (6, 8, 0, "routes", "10.0.0.0/24 dev eth0\n"),
    ])
    counters_ = parse.net_counter_parse(c)
    assert rows_of(network.primary_interface(counters_, c), "host_id", "iface", "capture_id") == \
        [(7, "wlan0", 1), (7, "wlan0", 2)]
    assert rows_of(network.interface_inventory(counters_), "host_id", "iface", "samples") == \
        [(7, "eth0", 2), (7, "wlan0", 2), (8, "eth0", 1), (8, "wlan0", 1)]
    hist = rows_of(network.primary_interface_history(c), "host_id", "capture_id", "iface", "previous_iface")
    assert hist == [(7, 3, "wlan0", None), (7, 4, "eth0", "wlan0"), (8, 6, None, None)]


def test_counter_resets_and_daily_bytes(spark):
    c = counters(spark, [(0, 0), (6, 3), (1, 4), (4, 10)])
    assert rows_of(network.counter_resets(c), "samples", "resets") == [(4, 1)]
    daily = rows_of(network.reset_aware_daily_bytes(c), "rx_bytes", "tx_bytes", "intervals")
    assert daily == [(9 * MIB, 9 * MIB, 2)]


def test_primary_rates_on_odd_rows(spark, data_dir):
    c = spark.read.parquet(f"{data_dir}/odd/captures.parquet")
    r = primary_rates(c)
    assert r.filter(F.col("rx_rate") < 0).count() == 0
    assert r.count() == r.select("capture_id", "iface").distinct().count()


def test_rate_peaks_match_every_window_written_out(spark):
    # Samples with a reset, an idle day between two of them, and one in mid-window.
    samples = [(0.5, 0, 0), (4, 3000, 900), (7, 9000, 1000), (8, 100, 50), (90_001, 500_100, 50), (90_003.5, 900_100, 7_050)]
    rows = [(i, 1, at(s), "eth0", rx, tx) for i, (s, rx, tx) in enumerate(samples)]
    counters = spark.createDataFrame(rows, "capture_id long, host_id long, ts timestamp, iface string, rx_bytes long, tx_bytes long")
    got = {r["day"]: r for r in network.interface_rate_peaks(counters).collect()}

    filled = {}
    for (a, rx0, tx0), (b, rx1, tx1) in zip(samples, samples[1:]):
        if rx1 < rx0 or tx1 < tx0:
            continue
        for w in range(int(a // 3), int(-(-b // 3))):
            share = (min(b, 3 * w + 3) - max(a, 3 * w)) / (b - a)
            rx, tx = filled.get(w, (0, 0))
            filled[w] = rx + (rx1 - rx0) * share, tx + (tx1 - tx0) * share
    days = {}
    for w, sums in filled.items():
        days.setdefault(at(3 * w).date(), []).append((w, sums))
    assert set(got) == set(days)
    for day, windows in days.items():
        for i, c in enumerate(("rx", "tx")):
            most = max(sums[i] for _, sums in windows)
            assert got[day][f"peak_{c}_rate"] == pytest.approx(most / 3 / 1048576)
            named = (got[day][f"peak_{c}_at"].timestamp() - at(0).timestamp()) / 3
            assert dict(windows)[named][i] == pytest.approx(most)


def test_site_peak_load_equals_every_moment(spark):
    rng = random.Random(7)
    rows, pairs = [], []
    for host in range(6):
        second, rx, tx = 0, 0, 0
        for i in range(30):
            step, more = rng.randint(1, 4000), (rng.randint(-50, 5_000_000), rng.randint(0, 900_000))
            if i and more[0] >= 0:
                pairs.append((host, second, second + step, more[0] / step / 2**20, more[1] / step / 2**20))
            second, rx, tx = second + step, rx + more[0], tx + more[1]
            rows.append((100 * host + i, host, at(second), "eth0", 10_000 + rx, tx))
    counters = spark.createDataFrame(rows, "capture_id long, host_id long, ts timestamp, iface string, rx_bytes long, tx_bytes long")
    site = {0: 1, 1: 1, 2: 1, 3: 2, 4: 2, 5: None}
    got = {r["site_id"]: r for r in network.site_peak_load(counters, spark.createDataFrame(list(site.items()), "host_id long, site_id long")).collect()}
    assert got.keys() == {1, 2}
    for s, r in got.items():
        own = [p for p in pairs if site[p[0]] == s]
        for side, name in ((3, "rx"), (4, "tx")):
            load = lambda t: sum(p[side] for p in own if p[1] <= t < p[2])
            best = max(load(p[1]) for p in own)
            moment = (r[f"peak_{name}_at"].astimezone(dt.timezone.utc) - at(0)).total_seconds()
            assert abs(r[f"peak_{name}_rate"] - best) < 1e-9 and abs(load(moment) - best) < 1e-9
        assert r["hosts"] == len({p[0] for p in own})
