"""Spark-native jobs for three-phase electricity-meter telemetry.

Landed API responses become typed, de-duplicated raw readings; raw readings
become a regular 30-minute series per meter in which gaps are forward-filled
from the previous reading and flagged. Everything is expressed with built-in
DataFrame operations so Catalyst plans it and every step scales out by meter,
day and bucket.
"""

__version__ = "0.1.0"
