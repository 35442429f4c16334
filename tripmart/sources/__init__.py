"""Readers and converters for landed inputs: trip files, zones, weather, run requests."""

from tripmart.sources.trips import conform_trips, read_landed
from tripmart.sources.zones import ZoneLoadRefused, conform_zones, zone_gate_failures
from tripmart.sources.weather import (
    accepted_payloads, flatten_payloads, latest_accepted_payloads, payload_lengths,
    quarantined_payloads,
)
from tripmart.sources.requests import resolve_run_requests

__all__ = [
    "conform_trips", "read_landed", "ZoneLoadRefused", "conform_zones",
    "zone_gate_failures", "accepted_payloads", "flatten_payloads", "latest_accepted_payloads",
    "payload_lengths", "quarantined_payloads", "resolve_run_requests",
]
