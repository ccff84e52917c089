"""Finding personal data: fixed patterns, and further spans proposed widely and chosen by boosted trees."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlayers.llm.texts import measure_texts, slices
from wxlayers.llm.trees import BoostedTrees, fit_trees

#: The kinds that fixed patterns find.
FIXED = ("email", "ip", "card", "phone")
KINDS = (*FIXED, "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A digit run is taken whole, so long ones are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
GROUP = re.compile(r"[0-9]+")
#: Numbers written in groups, with or without a country code.
NUMBER = re.compile(r"[0-9]+(?:[ ().-]{1,3}[0-9]+)*")
#: Stretches of letters and digits that could be a key or a token.
OPAQUE = re.compile(r"[A-Za-z0-9+/=_-]{16,}+")
#: A name that tells a secret, right before its value.
NAMED = re.compile(r"""(?i)(?:token|secret|passw(?:or)?d|credential|auth|key)[a-z_]*["']?\s{0,3}[:=]\s{0,3}["']?$""")
#: Texts with ten digits close together or a value given to such a name, which hold a proposal.
TELLING = r"""[0-9](?:[ ().-]{0,3}[0-9]){9}|(?i:token|secret|passw|credential|auth|key)[A-Za-z_]*["']?\s{0,3}[:=]"""
HINTS = re.compile(r"(?i)tel|phone|call|fax|mobil|card|visa|kart|tarj|carte")

Span = tuple[int, int, int, bool]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each ``@`` outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def fixed_spans(text: str) -> list[Span]:
    """``(start, kind, end, True)`` for everything the fixed patterns accept; kinds count as in ``KINDS``."""
    found = [(a, 0, b, True) for a, b in emails(text)]
    if not DIGIT.search(text):
        return found
    found += [(m.start(), 1, m.end(), True) for m in IP.finditer(text) if all(map(is_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end(), True))
    found += [(m.start(), 3, m.end(), True) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def opaque_strings(text: str) -> Iterator[tuple[int, int, int, list[float]]]:
    """``(start, kind, end, features)`` of every stretch that mixes letters and digits and could be a secret."""
    for m in OPAQUE.finditer(text):
        span, before = m[0], text[max(0, m.start() - 32) : m.start()]
        digits = len(DIGIT.findall(span))
        if digits and any(map(str.isalpha, span)):
            named = bool(NAMED.search(before))
            upper, lower, after = sum(map(str.isupper, span)), sum(map(str.islower, span)), text[m.end() : m.end() + 1]
            shape = [len(span), digits / len(span), upper / len(span), lower / len(span), len(set(span)), *map(span.count, "-_+/=")]
            context = [not set(span.lower()) - set("0123456789abcdef"), before[-1:] in ".@:", after in ".@", before[-1:] in "\"'", named, named]
            yield m.start(), 4, m.end(), [4.0, *shape, *context]


def proposals(text: str) -> Iterator[tuple[int, int, int, list[float]]]:
    """``(start, kind, end, features)`` of every stretch that could be a card or phone number or a secret."""
    yield from opaque_strings(text)
    for run in NUMBER.finditer(text):
        if run.end() - run.start() < 10:
            continue
        groups = [m.span() for m in GROUP.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for j in range(i, len(groups)):
                digits += groups[j][1] - groups[j][0]
                if digits > 19:
                    break
                kinds = [k for k, fits in ((2, digits >= 14), (3, 10 <= digits <= 15)) if fits]
                if kinds:
                    shape = describe(text, groups, i, j)
                    yield from ((start, k, groups[j][1], [float(k), *shape]) for k in kinds)


def describe(text: str, groups: list[tuple[int, int]], i: int, j: int) -> list[float]:
    """Format and context of the digit groups ``i`` to ``j`` of a run."""
    start, end = groups[i][0], groups[j][1]
    span, sizes = text[start:end], [b - a for a, b in groups[i : j + 1]]
    before, after = text[max(0, start - 24) : start], text[end : end + 1]
    return [
        sum(sizes),
        len(sizes),
        max(sizes),
        min(sizes),
        sizes[-1],
        *map(span.count, " -.()"),
        passes_luhn("".join(GROUP.findall(span))),
        before[-1:].isalnum(),
        after.isalnum(),
        i > 0,
        j < len(groups) - 1,
        bool(HINTS.search(before)),
    ]


def reworded(found: str, kind: int) -> tuple[str, str]:
    """An accepted span in a form that the fixed patterns miss: what goes before it, and the span."""
    groups = [m.start() for m in GROUP.finditer(found)]
    if kind == 2:
        digits = "".join(GROUP.findall(found))
        return "", ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        local = found[groups[1] :] if len(groups) > 1 else ""
        if len(DIGIT.findall(local)) < 10:
            return "", found[1:]
        return "(" * (found[groups[1] - 1] == "("), local
    return "", found


def label_proposals(text: str) -> tuple[list[list[float]], list[bool]]:
    """Features of all proposals, and whether each is right, in a text whose accepted spans are reworded.

    What the fixed patterns accept is never left to the trees, so they learn
    from the same data in the forms that are.  A whole run of digits after a word
    such as "phone" that no pattern accepts is left out: it may well be right.
    """
    parts, size, end, right = [], 0, 0, set()
    for a, kind, b, _ in fixed_spans(text):
        if a >= end:
            before, span = reworded(text[a:b], kind)
            parts += [text[end:a], before, span]
            size += a - end + len(before) + len(span)
            right.add((size - len(span), kind, size))
            end = b
    features, truth = [], []
    for a, kind, b, shape in proposals("".join([*parts, text[end:]])):
        *described, earlier, later, hinted = shape
        if kind == 4:
            features += [shape, [*described, earlier, 0.0, 0.0]] if hinted else [shape]
            truth += [True, False] if hinted else [False]
        elif (a, kind, b) in right or earlier or later or not hinted:
            features.append(shape)
            truth.append((a, kind, b) in right)
    return features, truth


def train(docs: DataFrame, texts: int = 20_000, precision: float = 0.99) -> tuple[BoostedTrees, float]:
    """Boosted trees over proposals, and the score from which they are trusted.

    Learns from about ``texts`` of the documents that hold something to propose,
    drawn by a hash of ``doc_id``.  Each proposal is scored by trees fitted on
    the other three quarters of those documents.  The threshold lies halfway
    between the last score down to which ``precision`` of the proposals are
    right and the next one; with fewer than 20 right ones in all, no proposal is
    accepted.
    """
    docs = docs.where(F.col("text").rlike(TELLING))
    share = min(1.0, texts / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def measure(found: list[str]) -> list:
        rows = [label_proposals(t) for t in found]
        return [[np.array(x, "<f4").tobytes() for x, _ in rows], [np.array(y, bool).tobytes() for _, y in rows]]

    fields = T.StructType([T.StructField("features", T.BinaryType()), T.StructField("right", T.BinaryType())])
    rows = measure_texts(sample, F.col("doc_id"), fields, measure).where("octet_length(right) > 0").collect()
    rows.sort(key=lambda r: (r["features"], r["right"]))
    if not rows:
        return fit_trees(np.zeros((0, 1)), np.zeros(0)), np.inf
    right = [np.frombuffer(r["right"], bool) for r in rows]
    features = [np.frombuffer(r["features"], "<f4").reshape(len(y), -1) for r, y in zip(rows, right, strict=True)]
    quarter = np.concatenate([np.full(len(y), i % 4) for i, y in enumerate(right)])
    x, y = np.concatenate(features), np.concatenate(right)
    scores = np.zeros(len(y))
    for q in range(4):
        scores[quarter == q] = fit_trees(x[quarter != q], y[quarter != q]).probability(x[quarter == q])
    order = np.argsort(-scores, kind="stable")
    good = np.flatnonzero(np.cumsum(y[order]) >= precision * np.arange(1, len(order) + 1))
    if y.sum() < 20 or not len(good):
        return fit_trees(x, y), np.inf
    last_and_next = scores[order][good[-1] : good[-1] + 2]
    return fit_trees(x, y), max(0.5, float(last_and_next.mean()))


def all_spans(text: str, trees: BoostedTrees, threshold: float) -> list[Span]:
    """The fixed spans, and the best proposals that overlap neither them nor one another."""
    found = fixed_spans(text)
    rows = list(proposals(text)) if np.isfinite(threshold) else []
    if not rows:
        return found
    scores = trees.probability(np.array([f for *_, f in rows]))
    for i in np.argsort(-scores, kind="stable"):
        start, kind, end, _ = rows[i]
        if scores[i] < threshold:
            break
        if all(end <= a or b <= start for a, _, b, _ in found):
            found.append((start, kind, end, False))
    return sorted(found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``spans`` of personal data in every whole text: start, kind, end, and whether a fixed pattern found it.

    Positions count code points from 0, ends excluded.  A null text has none.
    """
    trees, threshold = train(docs)
    span = "array<struct<start:int,kind:string,end:int,base:boolean>>"

    def measure(texts: list[str]) -> list:
        found = [all_spans(t, trees, threshold) for t in texts]
        return [[[(a, KINDS[k], b, base) for a, k, b, base in spans] for spans in found]]

    fields = T.StructType([T.StructField("spans", T.DataType.fromDDL(span))])
    return measure_texts(docs, F.col("doc_id"), fields, measure)


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced together."""
    parts, end = [], 0
    for a, kind, b, _ in spans:
        if a >= end:
            parts += [text[end:a], f"[{KINDS[kind].upper()}]"]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def redact_batches(texts: Iterable[pa.Array], trees: BoostedTrees, threshold: float) -> Iterator[pa.Array]:
    """The texts with personal data replaced, a bounded slice at a time, so that few are held twice."""
    for batch in texts:
        for part in slices(pa.RecordBatch.from_arrays([batch], ["text"]), 0):
            found = part.column(0).to_pylist()
            yield pa.array([t and redacted(t, all_spans(t, trees, threshold)) for t in found], pa.string())


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``; all other columns, and null texts, stay as they are."""
    trees, threshold = train(docs)

    @F.arrow_udf("string")
    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return redact_batches(texts, trees, threshold)

    return docs.withColumn("text", clean("text"))
