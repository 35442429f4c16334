"""Structured Streaming jobs over a landing folder of trip files.

Each job keeps its progress in a checkpoint folder under the cluster's shared
folder, so a stopped or failed job restarts where it left off.
"""
from tripmart.streaming.landings import start_trip_landings
from tripmart.streaming.counts import start_hourly_zone_counts

__all__ = ["start_trip_landings", "start_hourly_zone_counts"]
