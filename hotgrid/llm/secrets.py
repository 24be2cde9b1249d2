"""Finding and removing secrets: known formats, and strings too random to be words.

Known formats are assignments to names such as "password", cloud access keys
and long hexadecimal runs. Other secrets show by their entropy: a window slides
over every long unbroken string, and the counts of its characters are updated
by the one that enters and the one that leaves. Windows of high Shannon entropy
for their class of characters join into a span, unless an allow-list entry
explains the string.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long>>"
KNOWN_KINDS = ("assign", "access", "hex")
KINDS = (*KNOWN_KINDS, "entropy")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_HEX = re.compile(r"[0-9a-f]{16,}")


@dataclass(frozen=True)
class EntropyScan:
    """Window length in characters and the least bits per character by class.

    Random hexadecimal digits reach about 3.3 bits in a window of 20 and random
    letters with digits about 4.0; words and numbers stay below. A string of
    less than a window is one window of its own, with limits lowered in
    proportion to the bits that so many characters can have. Strings
    without a digit or without a letter are never secrets here. ``allowed``
    lists patterns whose matches are left alone.
    """

    window: int = 20
    hex_bits: float = 3.0
    mixed_bits: float = 3.7
    allowed: tuple[str, ...] = (
        r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",  # record ids
        r"(?i)[a-z0-9_-]*(example|sample|placeholder)[a-z0-9_-]*",
        r"(?:[A-Za-z]+[/_=-])+[A-Za-z]*[0-9]{0,8}",  # paths and joined words
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9A-Za-z:_/-]*",  # dates and what follows them
    )


def entropy_spans(text: str, start: int, end: int, scan: EntropyScan) -> list[tuple[int, int]]:
    """Spans of ``text[start:end]`` whose windows are too random for their class."""
    part = text[start:end]
    if part.isalpha() or part.isdigit():
        return []
    w = min(scan.window, len(part))
    share = math.log2(w) / math.log2(scan.window)
    if any(re.fullmatch(p, part) for p in scan.allowed):
        return []
    term = [0.0] + [c * math.log2(c) for c in range(1, w + 2)]
    counts: dict[str, int] = {}
    total, digits, letters, others = 0.0, 0, 0, 0
    out: list[tuple[int, int]] = []
    for i, char in enumerate(part):
        for sign, step in ((char, 1), (part[i - w] if i >= w else "", -1)):
            if not sign:
                continue
            n = counts.get(sign, 0)
            total += term[n + step] - term[n]
            counts[sign] = n + step
            digits += step * sign.isdigit()
            letters += step * sign.isalpha()
            others += step * (sign not in "0123456789abcdefABCDEF")
        if i >= w - 1 and digits and letters:
            bits = math.log2(w) - total / w
            if bits >= share * (scan.mixed_bits if others else scan.hex_bits):
                a, b = start + i - w + 1, start + i + 1
                if out and a <= out[-1][1]:
                    out[-1] = (out[-1][0], b)
                else:
                    out.append((a, b))
    return out


def secret_spans(text: str | None, scan: EntropyScan = EntropyScan()) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind.

    Positions count code points, ends are exclusive. Matches of one kind never
    overlap. An entropy span is reported only where it covers something that
    no known format does. A null text has no secrets.
    """
    found: list[tuple[str, int, int]] = []
    if not text:
        return found
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    for run in _UNBROKEN.finditer(text):
        found += [("hex", *m.span()) for m in _HEX.finditer(text, *run.span())]
    # How far the known spans reach that start at or before each of their starts.
    starts = sorted(s for _, s, _ in found)
    reach = list(accumulate((e for _, e in sorted((s, e) for _, s, e in found)), max))
    for run in _UNBROKEN.finditer(text):
        for a, b in entropy_spans(text, *run.span(), scan):
            before = bisect_right(starts, a)
            if not before or reach[before - 1] < b:
                found.append(("entropy", a, b))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def redact(text: str | None, mask: str, scan: EntropyScan = EntropyScan()) -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``."""
    spans = secret_spans(text, scan)
    if not spans:
        return text
    out, at, end = [], 0, -1
    for _, a, b in spans:
        if a >= end:
            if end >= 0:
                at = end
            out += [text[at:a], mask]
        end = max(end, b)
    return "".join(out) + text[end:]


def find_secrets(text: Column | str, scan: EntropyScan = EntropyScan()) -> Column:
    """``array<struct<kind, start, end>>`` of a text column; see ``secret_spans``."""

    @F.arrow_udf(SPANS)
    def find(texts):
        import pyarrow as pa

        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py(), scan)] for t in texts]
        return pa.array(rows, kind)

    return find(text)


def without_secrets(docs: DataFrame, mask: str = "[removed]", scan: EntropyScan = EntropyScan()) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars`` brought up to date.

    All rows and other columns stay as they are, null texts too. ``n_chars``
    is only touched where a text changed.
    """

    @F.arrow_udf("string")
    def clean(texts):
        import pyarrow as pa

        return pa.array([redact(t.as_py(), mask, scan) for t in texts], pa.string())

    cleaned = docs.withColumn("_clean", clean("text"))
    if "n_chars" in docs.columns:
        changed = ~F.col("_clean").eqNullSafe(F.col("text"))
        cleaned = cleaned.withColumn(
            "n_chars", F.when(changed, F.length("_clean").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cleaned.withColumn("text", F.col("_clean")).select(*docs.columns)
