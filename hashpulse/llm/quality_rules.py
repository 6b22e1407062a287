"""Quality rules whose cutoffs keep false rejections under a stated risk.

A rule rejects a document if one of its measures is above a cutoff.  Labelled
documents decide the cutoff, for each stratum on its own.  From the mildest cutoff
on, an exact binomial test asks whether the rule rejects at most a share ``risk``
of the good documents; testing stops at the first cutoff that can't show it.  All
cutoffs before that hold together with probability ``1 - doubt``, as the doubt is
shared out among all rules and strata.  The one of these that rejects most bad
documents for the good ones it costs is taken, the mildest among equals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashpulse.llm import words as W
from hashpulse.llm.text_measures import NAMES, measure

#: Each rule's measure, and its cutoffs from mild to strict.
RULES = {
    "symbols_per_word": ("n_symbols / greatest(n_words, 1)", [4 * 0.8 ** i for i in range(25)]),
    "letters_per_word": ("word_chars / greatest(n_words, 1)", [20 * 0.95 ** i for i in range(30)]),
    "repeated_lines": ("n_dup_lines", [100 * 0.8 ** i for i in range(22)]),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", [0.95 - 0.05 * i for i in range(19)]),
}
#: Good documents that one more rejected bad one is not worth.
COST = 0.1


def measured(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but for ``text``, and the counts of :func:`text_measures.measure` of the whole text.

    A column that already has the name of a count is left out.
    """
    others = [c for c in docs.columns if c not in ["text", *NAMES]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in W.slices(batch["text"]):
                counts = [pa.array(x, pa.int64()) for x in measure(batch["text"][start:stop])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][start:stop] for c in others), *counts], [*others, *NAMES])

    kept = docs.select(*others, "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text"]
    return kept.mapInArrow(run, ", ".join([*fields, *(f"{n} long" for n in NAMES)]))


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """The chance of ``k`` successes or fewer in ``n`` independent tries of chance ``p``."""
    if k >= n or p <= 0:
        return 1.0
    log = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
           + k * math.log(p) + (n - k) * math.log1p(-p))
    term, total = 1.0, 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if i < n * p and term < 1e-17 * total:
            break
    return min(1.0, math.exp(log + math.log(total)))


def cutoffs(labelled: DataFrame, risk: float = 0.05, doubt: float = 0.05) -> dict[str, dict[str, float]]:
    """Cutoffs of each stratum, by rule; a rule without a safe cutoff that helps is left out.

    ``labelled`` needs the counts of :func:`measured`, ``stratum`` (string) and
    ``quality`` (1 good, 0 bad; rows with another value don't count).  At most a share
    ``risk`` of a stratum's good documents is rejected by all its rules together.
    Only counts for each stratum and cutoff reach the driver.
    """
    counts = [F.count_if((F.col("quality") == good) & (F.expr(value) > cut)).alias(f"{rule}:{good}:{i}")
              for rule, (value, grid) in RULES.items() for i, cut in enumerate(grid) for good in (0, 1)]
    strata = labelled.where("stratum is not null").groupBy("stratum").agg(
        F.count_if(F.col("quality") == 1).alias("good"), *counts).collect()
    out: dict[str, dict[str, float]] = {}
    for row in strata:
        chosen = out[row["stratum"]] = {}
        for rule, (_, grid) in RULES.items():
            best = 0.0
            for i, cut in enumerate(grid):
                wrong = row[f"{rule}:1:{i}"]
                if chance_of_at_most(wrong, row["good"], risk / len(RULES)) > doubt / (len(RULES) * len(strata)):
                    break
                gain = COST * row[f"{rule}:0:{i}"] - wrong
                if gain > best:
                    best, chosen[rule] = gain, cut
    return out


def passes(chosen: dict[str, dict[str, float]]) -> Column:
    """Whether a document with ``stratum`` and the counts of :func:`measured` is under all cutoffs of its stratum.

    A document of a stratum without cutoffs passes.
    """
    fails = F.lit(False)
    for stratum, rules in chosen.items():
        for rule, cut in rules.items():
            fails = fails | ((F.col("stratum") == stratum) & (F.expr(RULES[rule][0]) > cut))
    return ~F.coalesce(fails, F.lit(False))
