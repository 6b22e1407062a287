"""Secrets in texts: credentials given in plain, access keys, long hexadecimal strings and the like.

All rules are compiled into one automaton that passes over the bytes once.  Only
the few pieces of text in which it finds something are looked at rule by rule, to
tell the exact span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashpulse.llm import words as W
from hashpulse.llm.automaton import Automaton, compile_rules

_GIVEN = rb"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?"""

#: For each kind: the expression, the group that has to be long enough, its least length, and
#: what a text with a long enough match must hold.  The last is for the automaton: a rare beginning
#: is enough there, as each count of characters multiplies its states.
RULES = {
    "assign": (_GIVEN + rb"([A-Za-z0-9+/_.=-]+)", 2, 6, _GIVEN + rb"[A-Za-z0-9+/_.=-]{6}"),
    "access": (rb"AKIA[A-Z0-9]+", 0, 20, rb"AKIA[A-Z0-9]{16}"),
    "hex": (rb"[0-9a-f]+", 0, 24, rb"[0-9a-f]{24}"),
    "github": (rb"gh[pousr]_[A-Za-z0-9]+", 0, 40, rb"gh[pousr]_[A-Za-z0-9]"),
    "slack": (rb"xox[abprs]-[A-Za-z0-9-]+", 0, 15, rb"xox[abprs]-[A-Za-z0-9-]"),
    "private_key": (rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0, rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
}
SCAN_BYTES = 16 << 20

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(automaton: Automaton, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    exact = [(kind, re.compile(pattern), group, least) for kind, (pattern, group, least, _) in RULES.items()]
    for batch in batches:
        for start, stop in W.slices(batch["text"], SCAN_BYTES):
            pieces = W.split_words(batch["text"][start:stop], apart=automaton.parting)
            long = np.flatnonzero(pieces.ends - pieces.starts >= automaton.shortest)
            hits = long[automaton.find(pieces.data, pieces.starts[long], pieces.ends[long])]
            _, offsets = W.text_bytes(batch["text"][start:stop])
            spans: list[list[dict]] = [[] for _ in range(stop - start)]
            for nth, hit in zip(np.searchsorted(pieces.first, hits, side="right") - 1, hits):
                a, piece = pieces.starts[hit], pieces.data[pieces.starts[hit]:pieces.ends[hit]].tobytes()
                before = W.characters(pieces.data[offsets[nth]:a])
                for kind, pattern, group, least in exact:
                    for match in pattern.finditer(piece):
                        if len(match[group]) >= least:
                            x, y = match.span()
                            first = before + W.characters(pieces.data[a:a + x])
                            spans[nth].append({"kind": kind, "start": first, "end": first + y - x})
            order = list(RULES)
            for found in spans:
                found.sort(key=lambda s: (s["start"], order.index(s["kind"])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][start:stop], pa.array(spans, _SPANS)], ["doc_id", "spans"])


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each document: the ``kind``, ``start`` and ``end`` of each secret in its whole ``text``.

    Positions count characters, ``end`` is behind the last one.  Within a kind, spans
    are the leftmost longest matches that don't overlap; different kinds may.  They are
    sorted by start, then in the order of ``RULES``.  Null and empty texts have none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    automaton = compile_rules([rule[3] for rule in RULES.values()])
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, automaton), f"doc_id {kind}, spans array<struct<kind string, start long, end long>>")
