"""Secrets in documents, found by one automaton for all rules in a single pass over the bytes.

The rules' patterns are compiled into one table (see ``automaton``).  Its pass
yields the short spans in which some rule may match; an exact check inside the
span then fixes where each match starts and ends and how long its secret is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    Matches are leftmost and do not overlap others of their kind.  One whose
    ``group`` (0: the whole match) is shorter than ``at_least`` is dropped,
    and the text it covers is not searched again.  Rules with the same
    ``found_by`` share that wider pattern in the automaton; each of their
    matches must lie within one of its matches.  This keeps the automaton small,
    since every pattern that can go on for long multiplies its states.
    """

    kind: str
    pattern: str
    at_least: int = 1
    group: int = 0
    ignore_case: bool = False
    found_by: str = ""


#: Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),  # a run of 16 or more; shorter runs never hold a match
)
#: How tokens with a fixed prefix and the names in addresses begin, and all that may follow.
PREFIXED = r"""(gh[opsur]_|github_pat_|xox[abeoprs]-|AIza|[prs]k_(live|test)_|eyJ|://)[^\x00-\x20"'/]+"""
#: Tokens with a fixed prefix, signed web tokens, private keys, and passwords in addresses of databases and other services.
MORE_RULES = (
    Rule("github", r"(gh[opsur]|github_pat)_[A-Za-z0-9_]+", 40, found_by=PREFIXED),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]+", 20, found_by=PREFIXED),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39, found_by=PREFIXED),
    Rule("stripe", r"[prs]k_(live|test)_[A-Za-z0-9]+", 24, found_by=PREFIXED),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", found_by=PREFIXED),
    Rule("url_password", r"""://[^\x00-\x20"'/:@]+:[^\x00-\x20"'/@]+@""", found_by=PREFIXED),
)


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[int, re.Pattern[bytes]]]]:
    """The automaton, and for each rule the number of its pattern there and its exact pattern."""
    searched = [(r.found_by or r.pattern, r.ignore_case) for r in rules]
    patterns = list(dict.fromkeys(searched))
    exact = [re.compile(r.pattern.encode(), re.IGNORECASE if r.ignore_case else 0) for r in rules]
    return Automaton(patterns), [(patterns.index(p), e) for p, e in zip(searched, exact)]


def find_in_bytes(data: np.ndarray, text_starts: np.ndarray, rules: tuple[Rule, ...]) -> Iterator[tuple[int, int, int]]:
    """Matches (rule number, start, end) in texts that lie one after another in ``data``."""
    automaton, exact = _compiled(rules)
    for start, end, accepted in automaton.scan(data, text_starts):
        span = data[start:end].tobytes()
        for k, rule in enumerate(rules):
            pattern, matches = exact[k]
            if accepted >> pattern & 1:
                for m in matches.finditer(span):
                    if m.end(rule.group) - m.start(rule.group) >= rule.at_least:
                        yield k, start + m.start(), start + m.end()


def find_secrets(
    documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row (doc_id, secrets) per document: an array of (kind, start, end) by start, then by the rules' order.

    Places are code points, the end exclusive.  A document without secrets,
    with an empty or with a null text has an empty array.  Repeated rows and
    ids stay as they are; other columns are ignored.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                texts = part.column(1).fill_null("").cast(pa.large_string())
                offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                offsets = offsets - offsets[0]
                per_text: dict[int, list[tuple[int, int, int]]] = {}
                for rule, start, end in find_in_bytes(data, offsets[:-1], rules) if len(data) else ():
                    text = int(np.searchsorted(offsets, start, side="right")) - 1
                    before = data[offsets[text] : start]
                    at = len(before) - int(np.count_nonzero((before & 0xC0) == 0x80))  # bytes that continue a character
                    per_text.setdefault(text, []).append((at, rule, at + end - start))
                secrets = [
                    [{"kind": rules[rule].kind, "start": a, "end": b} for a, rule, b in sorted(per_text.get(k, ()))]
                    for k in range(len(texts))
                ]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.record_batch([part.column(0), pa.array(secrets, kind)], names=["doc_id", "secrets"])

    wanted = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return wanted.mapInArrow(found, "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def secret_report(secrets: DataFrame) -> DataFrame:
    """Counts of the base kinds, the digest of their spans, and all spans as text, from the rows of ``find_secrets``.

    A span is written kind:start:end; spans are joined by commas.
    """

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return secrets.select(
        "doc_id",
        *(of_kind(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
        F.sha2(written(base), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )
