"""Decimal accumulation for threshold decisions.

Double addition is not associative, so a sum over a shuffled group can differ in its last bits from
run to run, which matters when the result is compared with a threshold that samples can hit exactly.
Summing in a wide decimal makes such a comparison exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType

# 38 digits with 12 after the point: up to 10^26 before overflow, far beyond byte counts or finding
# counts summed over a day.
ACCUMULATOR = DecimalType(38, 12)
