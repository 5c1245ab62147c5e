"""Property tests: laws that hold for any input, checked on generated rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetbar.operators import network, parse
from tests.conftest import at, captures_df

FEW = settings(max_examples=6, deadline=None)

nums = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=25)), max_size=25)


samples = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 10**6), st.integers(0, 10**6)),
                   min_size=1, max_size=40)


@FEW
@given(st.lists(samples, min_size=1, max_size=4))
def test_rates_are_never_negative_and_ignore_partitioning(spark, series):
    rows, cid = [], 0
    for host, ss in enumerate(series):
        for sec, rx, tx in ss:
            cid += 1
            rows.append((cid, host, at(sec * 1000), "eth0", rx, tx))
    df = spark.createDataFrame(rows, "capture_id long, host_id long, ts timestamp, iface string, "
                                     "rx_bytes long, tx_bytes long")
    a = network.counter_rate(df, unit="KB", bucket_seconds=5000)
    b = network.counter_rate(df.repartition(7), unit="KB", bucket_seconds=5000)
    got_a = sorted(tuple(r) for r in a.collect())
    assert got_a == sorted(tuple(r) for r in b.collect())
    assert all(r[5] >= 0 and r[6] >= 0 and r[4] > 0 for r in got_a)


TOKENS = list("ab :%,/\n\t0123456789.-+") + ["Battery 0: ", "state: ", "percentage: ", "temp1_input: ",
                                              "MemTotal: ", " kB", "eth0:", "Discharging, "]
junk = st.lists(st.sampled_from(TOKENS), max_size=25).map("".join)


@FEW
@given(st.lists(st.tuples(st.sampled_from(parse.PARSED_PROBES), st.one_of(st.none(), junk)),
                min_size=1, max_size=40))
def test_each_capture_is_parsed_or_rejected_never_both(spark, caps):
    # Made-up probe text for the test, much of it deliberately malformed.
    c = captures_df(spark, [(i, 1, i, probe, body) for i, (probe, body) in enumerate(caps)])
    parsed = (parse.net_counter_parse(c).select("capture_id")
              .unionByName(parse.meminfo_parse(c).select("capture_id"))
              .unionByName(parse.gauge_parse(c).select("capture_id"))
              .unionByName(parse.battery_parse(c).select("capture_id")).distinct())
    rejected = parse.rejected_captures(c).select(F.col("record_id").alias("capture_id"))
    p = {r[0] for r in parsed.collect()}
    q = {r[0] for r in rejected.collect()}
    assert not (p & q)
    assert p | q == set(range(len(caps)))
