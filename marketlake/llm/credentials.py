"""Credentials in texts: fixed patterns, and strings of the same formats without their usual context.

Three patterns find credentials that announce themselves. The values they find are labelled examples, from
which one probabilistic automaton per kind is inferred (see ``automata``). Other long strings of letters and
digits are then scored by how likely the formats make them, so a bare key is found even where no
``password=`` stands before it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.automata import Automaton
from marketlake.llm.tables import carried, stored

KINDS = ["assign", "access", "hex", "format"]  # the last one: found by its format alone
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
NAMES = ("passw", "secret", "token", "api")

SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string())]))
SPANS = "array<struct<start:bigint,end:bigint,kind:string,value:string>>"


def pattern_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    """The spans of the three patterns, and those of other long strings with both letters and digits.

    A span is (start, end, kind, value), in code points; the value is the credential inside the span.
    """
    found, others = [], []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in LONG.finditer(text):  # the other two patterns can only match inside such a run
        inside = [(m.start(), m.end(), kind, m[0]) for kind, pattern in (("access", ACCESS), ("hex", HEX))
                  for m in pattern.finditer(text, run.start(), run.end())]
        found += inside
        if not inside and re.search("[0-9]", run[0]) and re.search("[A-Za-z]", run[0]):
            others.append((run.start(), run.end(), "format", run[0]))
    taken = [(s, e) for s, e, _, _ in found]
    others = [x for x in others if not any(s < x[1] and x[0] < e for s, e in taken)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]))), others


def _as_rows(spans: list[tuple]) -> list[dict]:
    return [dict(zip(("start", "end", "kind", "value"), span)) for span in spans]


def pattern_values(texts: pa.Array) -> pa.Array:
    """The credentials that the three patterns find in each text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
    return pa.array([[{"kind": k, "value": v} for _, _, k, v in pattern_spans(text.as_py() or "")[0]] for text in texts], kind)


def learn_formats(examples: DataFrame, most_examples: int = 1000) -> dict[str, tuple[Automaton, float]]:
    """An automaton and its least score for each kind with 20 examples (``kind``, ``value``) or more.

    Learns from ``most_examples`` distinct values per kind, chosen by hash; every fifth is held out, and the
    least score is what 95 % of those reach.
    """
    learned = {}
    for kind in KINDS[:3]:
        rows = examples.where(F.col("kind") == kind).select("value") \
            .orderBy(F.xxhash64("value"), "value").limit(most_examples).collect()
        values = [r[0] for r in rows]
        if len(values) >= 20:
            automaton = Automaton([x for i, x in enumerate(values) if i % 5])
            held_out = sorted(automaton.score(x) for x in values[::5])
            learned[kind] = (automaton, held_out[len(held_out) // 20])
    return learned


def find_credentials(documents: DataFrame, carry: list[str]) -> DataFrame:
    """Every document as the struct ``document`` of the carried columns, with ``spans``: an array of
    (start, end, kind, value) by start, then kind, in code points with the end exclusive.

    Null texts are empty. A table with too few credentials to learn from gives the patterns' spans alone. Rows alike
    all stay, with the same spans. Python sees the texts only: the carried columns stay in the JVM.
    """
    values = F.arrow_udf(pattern_values, "array<struct<kind:string,value:string>>")
    found = documents.select(F.explode_outer(values(F.col("text").cast("string"))).alias("x")).select("x.kind", "x.value")
    formats = learn_formats(stored(found.where("value IS NOT NULL").distinct(), "credentials"))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            certain, others = pattern_spans(text.as_py() or "")
            likely = [x for x in others if any(a.score(x[3]) >= least for a, least in formats.values())]
            rows.append(_as_rows(sorted(certain + likely, key=lambda x: (x[0], KINDS.index(x[2])))))
        return pa.array(rows, SPAN_TYPE)

    return documents.select(carried(carry), spans(F.col("text").cast("string")).alias("spans"))


def span_list(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[credential]") -> Column:
    """The text with each credential replaced by ``mark``; overlapping spans are replaced as one."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] >= a["at"], F.concat(
                a["text"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.lit(mark)))
            .otherwise(a["text"]).alias("text")))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
