"""fleetbar: fleet-scale machine telemetry on Spark.

Raw probe output (``/proc/net/dev``, ``/proc/meminfo``, ``mpstat``, ``sensors``,
``df``, battery reports, VPN client status), archived weather replies and
window-layout snapshots go in; typed tables, alert bands, reset-aware network
rates and a per-host status board come out, in batch and with Structured
Streaming.  Every operator is a DataFrame-to-DataFrame function built from
Spark's own expressions, so Catalyst prunes, pushes down and code-generates the
whole job.
"""

__version__ = "0.2.0"
