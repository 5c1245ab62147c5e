"""The devices that status-bar settings name: interfaces, sensor chips and batteries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbar.functions.bands import band
from fleetbar.functions.text import lines
from fleetbar.operators import health, parse
from fleetbar.operators.settings import PROBE_BLOCK, attach_settings

#: Reports that name their device, by the block that shows them.
NAMING_PROBES = ("net_dev", "sensors", "acpi", "upower")

#: A chip's name is the line before its adapter; its section runs to the next name.
CHIP_NAME = r"(?md)^(.*)\n(?=Adapter:)"
ACPI_UNIT = r"(?m)^Battery\s+([0-9]+):\s*[^,\n]+,\s*[0-9]+%"
UPOWER_UNIT = r"(?m)^\s*native-path:\s*BAT([0-9]+)\s*$"


def device_names(probe: Column, body: Column) -> Column:
    """Names of the interfaces, chips or batteries that a report lists."""
    found = {"sensors": CHIP_NAME, "acpi": ACPI_UNIT, "upower": UPOWER_UNIT}
    names = F.when(probe == "net_dev", F.transform(parse.net_items(body), lambda i: i["iface"]))
    for name, pattern in found.items():
        names = names.when(probe == name, F.regexp_extract_all(body, F.lit(pattern), 1))
    return names


def missing_devices(current: DataFrame, captures: DataFrame) -> DataFrame:
    """Current settings that name a device which their host has never reported.

    ``reported`` lists the names that it did report.  Batteries of hosts with
    ``sysfs`` reports are left out, since those name none.
    """
    named = current.filter(F.col("block").isin("bandwidth", "temperature", "battery") & (F.col("instance") != ""))
    block = F.when(F.col("probe") == "net_dev", "bandwidth").when(F.col("probe") == "sensors", "temperature").otherwise("battery")
    reported = (captures.filter(F.col("probe").isin(*NAMING_PROBES, "sysfs"))
                .select("host_id", block.alias("block"), (F.col("probe") == "sysfs").alias("nameless"),
                        F.explode_outer(device_names(F.col("probe"), F.col("body"))).alias("name"))
                .groupBy("host_id", "block")
                .agg(F.array_sort(F.collect_set("name")).alias("reported"), F.bool_or("nameless").alias("nameless")))
    return (named.join(reported, ["host_id", "block"], "left")
                 .withColumn("reported", F.coalesce("reported", F.array().cast("array<string>")))
                 .filter(~F.coalesce("nameless", F.lit(False)) & ~F.array_contains("reported", F.col("instance")))
                 .select("host_id", "block", "instance", "changed_at", "reported"))


def _section(ls: Column, starts, ends) -> Column:
    """The lines from the first one that ``starts`` accepts up to the next that ``ends`` does.

    Both take a line's position.  Null if no line starts it.
    """
    places = F.sequence(F.lit(0), F.size(ls) - 1)
    start = F.get(F.filter(places, starts), 0)
    end = F.get(F.filter(places, lambda i: (i > start) & ends(i)), 0)
    return F.when(start.isNotNull(), F.slice(ls, start + 1, F.coalesce(end, F.size(ls)) - start))


def device_items(probe: Column, body: Column, device: Column) -> Column:
    """array<struct<state, value>> of the device's reading, with at most one element.

    A null device stands for the first chip of a ``sensors`` report.
    """
    ls = lines(body)
    text = lambda section: F.array_join(section, "\n")
    acpi = F.get(F.filter(ls, lambda l: F.regexp_extract(l, r"^Battery\s+([0-9]+):", 1) == device), 0)
    path = lambda i: F.get(ls, i).rlike(r"^\s*native-path:")
    upower = text(_section(ls, lambda i: F.regexp_extract(F.get(ls, i), r"^\s*native-path:\s*BAT([0-9]+)\s*$", 1) == device, path))
    name = lambda i: F.coalesce(F.get(ls, i + 1).startswith("Adapter:"), F.lit(False))
    chip = F.when(device.isNull(), body).otherwise(text(_section(ls, lambda i: name(i) & (F.get(ls, i) == device), name)))
    unit = F.get(parse.battery_items(probe, F.when(probe == "acpi", acpi).otherwise(upower)), 0)
    temperature = F.get(parse.gauge_items(probe, chip), 0)
    item = F.when(probe == "sensors", F.struct(F.lit(None).cast("string").alias("state"), temperature["value"].alias("value"))) \
        .otherwise(F.struct(F.lower(unit["state"]).alias("state"), unit["pct"].cast("double").alias("value")))
    return F.filter(F.array(item), lambda x: x["value"].isNotNull())


def device_readings(captures: DataFrame, valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings of the battery or sensor chip that each host's settings named at the time,
    and the captures without one, with a ``reason``.

    Without a named device the battery is ``0``, and the first chip counts.
    """
    c = captures.filter(F.col("probe").isin("acpi", "upower", "sensors")).select("capture_id", "host_id", "ts", "probe", "body").distinct()
    block = F.when(F.col("probe") == "sensors", PROBE_BLOCK["sensors"]).otherwise(PROBE_BLOCK["acpi"])
    sensors = F.col("probe") == "sensors"
    named = F.when(F.col("instance") != "", F.col("instance"))
    read = (attach_settings(c, block, valid)
            .withColumn("device", F.when(sensors, named).otherwise(F.coalesce(named, F.lit("0"))))
            .select("capture_id", "host_id", "ts", "probe", "device", "warn", "crit", F.col("body").isNull().alias("no_body"),
                    F.explode_outer(device_items(F.col("probe"), F.col("body"), F.col("device"))).alias("i")))
    warn, crit = F.coalesce("warn", F.lit(70.0)), F.coalesce("crit", F.lit(90.0))
    value, discharging = F.col("i")["value"], F.coalesce(F.col("i")["state"] == "discharging", F.lit(False))
    _, _, hot, too_hot = health.gauge_reading(F.lit("temperature"), value, temperature=(warn, crit))
    readings = read.filter(F.col("i").isNotNull()).select(
        "capture_id", "host_id", "ts", F.when(sensors, "temperature").otherwise("battery").alias("metric"), "device", value.alias("value"),
        F.when(sensors, hot).when(discharging, band(value, "battery_discharge")).cast("int").alias("band"),
        F.when(sensors, too_hot).otherwise(discharging & (value < 5)).alias("urgent"))
    aside = read.filter(F.col("i").isNull()).select(
        "capture_id", "host_id", "ts", "probe", "device", F.when(F.col("no_body"), "null_body").otherwise("no_reading_of_device").alias("reason"))
    return readings, aside
