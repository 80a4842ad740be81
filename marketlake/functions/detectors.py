"""Sensitive-data detectors: Java regular expressions counted with ``regexp_count``.

Matching is case-insensitive, left to right, without overlap. Boundaries ("no digit directly before
or after") are lookarounds, which Java's regex engine evaluates inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector name -> pattern. Email: local part, '@', dotted domain ending in two or more letters.
# IPv4: four dot-joined groups of 1-3 digits, no digit or dot on either side. Card: exactly 16
# consecutive digits. Phone: '+', 1-3 digits, then two or three space- or hyphen-led groups of 3-4
# digits, no digit after.
DETECTORS = {
    "email": r"(?i)[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ipv4": r"(?i)(?<![0-9.])[0-9]{1,3}(\.[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?i)(?<![0-9])[0-9]{16}(?![0-9])",
    "phone": r"(?i)\+[0-9]{1,3}([ -][0-9]{3,4}){2,3}(?![0-9])",
}


# A character every match of the detector contains. Rows without it skip the regex entirely, which
# keeps the scan close to a plain substring search on clean text.
REQUIRED_CHARACTER = {"email": "@", "ipv4": ".", "card": None, "phone": "+"}


def match_count(text: Column, detector: str) -> Column:
    """Number of non-overlapping matches of a detector in ``text``; 0 for NULL text."""
    count = F.regexp_count(text, F.lit(DETECTORS[detector]))
    needed = REQUIRED_CHARACTER[detector]
    if needed is not None:
        count = F.when(F.instr(text, needed) > 0, count).otherwise(F.lit(0))
    return F.coalesce(count, F.lit(0))
