"""Quality rules judged per document and per host.

A document that fails a hard rule is rejected on its own.  The other rules are
noisy for a single text, so its own evidence, how many times over the limit it is,
is weighed with the record of its host.  Rule failures are counted per host, and
each rate is shrunk towards the rate of all hosts with an empirical beta prior (a
host with few documents stays near the mean).  The rate gives the odds that a
failure is a real one before the text is seen, and they grow with the power
``EVIDENCE`` of the excess.  Clear failures thus cost a document its place on any
host, slight ones only on hosts where they are common.  One bad page never
condemns a clean one.

A null text has no words and fails the hard rules.  A null host is one host of
its own.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import WORDS, covered, windows
from ledgerloom.operators.sizing import broadcast_if_bounded

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Rules that reject a document on their own.
HARD = {
    "few_words": lambda s: s["n_words"] < 10,
    "repetition": lambda s: 100 * s["n_repeat_words"] > 20 * s["n_words"],
}
#: How many times over its limit a document is; above one, the rule fails.
SOFT = {
    "symbols": lambda s: 10 * s["n_symbols"] / F.greatest(s["n_words"], F.lit(1)),
    "copied_lines": lambda s: 10 * s["n_dup_lines"] / F.greatest(3 * s["n_lines"], F.lit(1)),
    "word_length": lambda s: F.greatest(s["word_chars"] / F.greatest(12 * s["n_words"], F.lit(1)), 3 * s["n_words"] / F.greatest(s["word_chars"], F.lit(1))),
}
EVIDENCE = 8
#: An excess that no host's record excuses.
CLEAR = 2.0


def measure(text: bytes) -> tuple[int, ...]:
    """The counts named in ``FIELDS`` for one text."""
    words = text.split()
    seen: set[bytes] = set()
    copies = lines = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            copies += line in seen
            seen.add(line)
    spaces = len(text) - sum(map(len, words))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(text.decode()) - spaces, symbols, copies, repeated_words(words), lines


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window which the text holds more than once."""
    found = windows(WORDS.of(words), REPEAT_WINDOW)
    order = np.sort(found)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    return int(covered(np.flatnonzero(np.isin(found, twice)), REPEAT_WINDOW, len(words)).sum())


def _measured(texts: pa.Array) -> pa.Array:
    found = [measure(x.as_py() or b"") for x in texts]
    columns = list(zip(*found, strict=True)) or [[] for _ in FIELDS]
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], names=list(FIELDS))


def statistics(text: str = "text") -> Column:
    """A struct of ``FIELDS`` for a text column."""
    return F.arrow_udf(_measured, ", ".join(f"{name} long" for name in FIELDS))(F.col(text).cast("binary"))


def hard_failure(counts: str) -> Column:
    """Whether a hard rule fails, from a struct column of counts."""
    return HARD["few_words"](F.col(counts)) | HARD["repetition"](F.col(counts))


def host_limits(measured: DataFrame, host: str, counts: str) -> DataFrame:
    """``host`` and, for each soft rule, the excess from which failing it costs a
    document its place there: from 1, any failure, to ``CLEAR``.

    The beta prior of a rule comes from the mean and the variance of the
    failure rates over all hosts (method of moments).  Map tasks send one row
    per host, so a host with a third of all documents is no hot group.
    """
    fails = [F.count_if(excess(F.col(counts)) > 1).alias(name) for name, excess in SOFT.items()]
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), *fails)
    rates = [f(F.col(x) / F.col("n")).alias(f"{x}_{y}") for x in SOFT for y, f in (("mean", F.avg), ("var", F.var_samp))]
    spread = hosts.agg(*rates).first()
    limits = []
    for name in SOFT:
        mean, var = spread[f"{name}_mean"] or 0.0, spread[f"{name}_var"] or 0.0
        weight = max(mean * (1 - mean) / var - 1, 1.0) if var > 0 else 1e6
        real, other = F.col(name) + weight * mean, F.col("n") - F.col(name) + weight * (1 - mean)
        excused = F.when(real > 0, F.pow(other / F.greatest(real, F.lit(1e-9)), F.lit(1 / EVIDENCE))).otherwise(CLEAR)
        limits.append(F.least(F.greatest(excused, F.lit(1.0)), F.lit(CLEAR)).alias(name))
    return hosts.select("host", *limits)


def judge(measured: DataFrame, hosts: DataFrame, host: str, counts: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that carry counts."""
    listed = broadcast_if_bounded(hosts.select(F.struct("*").alias("_host")))
    joined = measured.join(listed, F.col(host).eqNullSafe(F.col("_host.host")), "left")
    condemned = F.lit(False)
    for name, excess in SOFT.items():
        found = excess(F.col(counts))
        condemned |= (found > 1) & (found >= F.coalesce(F.col(f"_host.{name}"), F.lit(CLEAR)))
    failed = hard_failure(counts)
    return joined.withColumns({"base_failed": failed, "kept": ~failed & ~condemned}).drop("_host")
