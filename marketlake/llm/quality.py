"""Quality rules judged per document and per host.

Fixed rules reject broken documents outright. Softer signs of poor text (symbol clutter, repeated lines,
odd word lengths) are common in good documents too, so they count only on hosts where they are the rule:
each host's failure rate is shrunk towards the corpus with a beta prior fitted to all hosts. A host whose rate then is
surely above the corpus's is a poor one, and that verdict is joined back to its documents. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import carried, stored, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def word_array(text: Column) -> Column:
    """Words between runs of ASCII white space; an empty array for text without words."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeated_words(documents: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` from ``words``: words inside windows of five that occur twice or more."""
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    # Equal windows stand next to each other once sorted; most texts have none and skip the sort.
    ordered = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    by_hash = F.col("ordered")
    starts = F.sort_array(F.filter(
        F.transform(by_hash, lambda x, j: F.when(
            (F.get(by_hash, j - 1)["h"] == x["h"]) | (F.get(by_hash, j + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull()))
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda a, i: F.struct((i + WINDOW).alias("end"),
                              (a["total"] + i + WINDOW - F.greatest(a["end"], i)).alias("total")),
        lambda a: a["total"])
    return (
        documents.withColumn("windows", windows).withColumn("ordered", ordered).withColumn("starts", starts)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("windows", "ordered", "starts")
    )


def measure(documents: DataFrame, carry: list[str]) -> DataFrame:
    """One row per document: the struct ``document`` of the carried columns, its ``host`` and its counts."""
    text = text_or_empty()
    rows = documents.select(
        carried(carry), F.col("source").cast("string").alias("host"), text.alias("body"))
    rows = rows.withColumn("words", word_array(F.col("body")))
    rows = _repeated_words(rows)
    lines = F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return rows.withColumn("lines", lines).select(
        "document", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("body", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_repeat_words",
    )


def judge(documents: DataFrame, carry: list[str], min_words: int = 10, max_repeat_percent: int = 20,
          certainty: float = 2.0) -> DataFrame:
    """Judges every document; returns what ``measure`` returns with ``base_failed``, ``poor``,
    ``host_rate``, ``poor_host`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated
    windows. ``poor``: a softer sign, or ``base_failed``. ``host_rate``: share of poor documents on the
    host, shrunk by the prior. ``poor_host``: that rate is above the prior's mean by more than ``certainty`` of its standard
    deviations, so neither few documents nor small differences condemn a host. A document is kept unless it failed, or is
    poor on a poor host. A null text is an empty one and fails; documents without a host form one host.
    An empty table gives an empty result.
    """
    rows = measure(documents, carry)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    per_word = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    poor = failed | (10 * F.col("n_symbols") > F.col("n_words")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")) \
        | ~per_word.between(2, 15)
    rows = stored(rows.withColumn("base_failed", failed).withColumn("poor", poor), "quality")
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("poor").cast("long")).alias("bad"))
    prior_poor, prior_good = beta_prior(hosts)
    seen = F.col("n") + prior_poor + prior_good
    rate = (F.col("bad") + prior_poor) / seen
    doubt = F.sqrt(rate * (1 - rate) / (seen + 1))
    verdicts = hosts.select(
        F.coalesce("host", F.lit("")).alias("host_key"), F.col("host").isNull().alias("no_host"), rate.alias("host_rate"),
        (rate - certainty * doubt > prior_poor / (prior_poor + prior_good)).alias("poor_host"))
    return (
        rows.withColumn("host_key", F.coalesce("host", F.lit(""))).withColumn("no_host", F.col("host").isNull())
        .join(verdicts, ["host_key", "no_host"])
        .withColumn("kept", ~F.col("base_failed") & ~(F.col("poor") & F.col("poor_host")))
        .drop("host_key", "no_host")
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta prior of the hosts' failure rates by the method of moments, from ``n`` and ``bad``.

    Only the aggregate's single row comes to the driver. Where all hosts agree, or there is one host, the
    prior is the corpus rate with the weight of 100 documents.
    """
    rate = F.col("bad") / F.col("n")
    row = hosts.agg(
        F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n")).alias("inverse_n"),
    ).first()
    if not row["n"]:
        return 1.0, 1.0
    mean = min(max(row["bad"] / row["n"], 1e-3), 1 - 1e-3)
    noise = mean * (1 - mean) * row["inverse_n"]  # the part of the spread that small hosts cause by chance
    between = row["spread"] - noise
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 100.0) if between > 0 else 100.0
    return mean * weight, (1 - mean) * weight
