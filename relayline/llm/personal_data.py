"""Personal data in texts by a semi-Markov conditional random field.

Strict patterns find addresses and numbers in their usual forms. The random field finds more: it
scores whole candidate segments, by features that only a complete span has (how many digits, which
separators, a valid check digit, the words before it), and dynamic programming over segments of
bounded length chooses boundaries and kinds jointly. Its spans are added where no strict one lies.

The field is trained when first needed, on generated examples, since real personal data has no
place in a library. Offsets count code points and ends are exclusive. Null and empty texts have no
spans. Repeated rows get the same spans.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.deploy import ship_package
from relayline.sources.tables import read_table


class Span(NamedTuple):
    kind: str
    start: int
    end: int


#: In the order in which span lists name them.
KINDS = ("email", "ip", "card", "phone", "account")
BASE_KINDS = KINDS[:4]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
# Starting only where a run of digits starts gives the same matches and keeps long runs linear.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def strict_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind's pattern that also pass its check."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        # The local part is all that can belong to it before the sign, back to the last address.
        start = at = match.start()
        while start > free and not _LOCAL_END.match(text[start - 1]):
            start -= 1
        if start < at:
            found.append(Span("email", start, match.end()))
            free = match.end()
    found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m.groups()))]
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(Span("card", *match.span()))
    found += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# The random field.

#: Atoms that a segment spans at most.
LONGEST = 19
_ATOM = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.DOTALL)
_MARK = re.compile(r"[0-9]+|@|\[at\]|\(at\)")
_SHAPES = tuple(
    re.compile(x)
    for x in (
        r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+",
        r"[\w.%+-]+ ?[\[(]at[\])] ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]+)+",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        r"[0-9]+(?:[ -][0-9]+)*",
        r"\+?[0-9]*[ .-]?(?:\([0-9]+\))?[ .-]?[0-9]+(?:[ .-][0-9]+)*",
        r"\([0-9]{2,5}\) ?[0-9]+(?:[ .-][0-9]+)*",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        r"[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}",
        r"\+.*",
    )
)
_CUES = tuple(
    re.compile(x, re.IGNORECASE)
    for x in (r"e-?mail|contact|write", r"\bip\b|host|server|address", r"card|visa|credit", r"tel|phone|call|fax|mobile", r"account|iban|konto|cuenta|compte")
)
_DIGIT_STEPS = (1, 7, 9, 12, 13, 16, 20)
N_FEATURES = 1 + len(_SHAPES) + len(_CUES) + len(_DIGIT_STEPS) + 4


class Segment(NamedTuple):
    """A candidate: its atoms, its offsets in the text, and which features it has."""

    first: int
    last: int
    start: int
    end: int
    features: tuple[int, ...]


def _features(text: str, start: int, end: int) -> tuple[int, ...]:
    span, before = text[start:end], text[max(0, start - 24) : start]
    digits = _digits(span)
    tests = [True, *(bool(x.fullmatch(span)) for x in _SHAPES), *(bool(x.search(before)) for x in _CUES)]
    tests += [a <= len(digits) < b for a, b in zip(_DIGIT_STEPS, (*_DIGIT_STEPS[1:], 1 << 30))]
    tests.append(len(digits) >= 13 and _luhn(digits))
    tests.append(len(digits) >= 4 and all(map(_is_octet, re.findall("[0-9]+", span))))
    tests.append(bool(re.search(r"[0-9][ .-]?$", before)))  # cut out of a longer number
    tests.append(bool(re.match(r"[ .-]?[0-9]", text[end : end + 2])))
    return tuple(k for k, holds in enumerate(tests) if holds)


def _segments(text: str, start: int, end: int) -> tuple[int, list[Segment]]:
    """How many atoms a part of a text has, and its candidate segments by their last atom."""
    atoms = [(m.start(), m.end()) for m in _ATOM.finditer(text, start, end)]
    found = []
    for first, (a, _) in enumerate(atoms):
        if not (text[a].isalnum() or text[a] in "+(") or a and text[a - 1].isalnum():
            continue
        marked = False
        for last in range(first, min(len(atoms), first + LONGEST)):
            b, c = atoms[last]
            if text[b].isspace() and (c - b > 1 or text[b] != " "):
                break
            marked = marked or text[b] in "0123456789@"  or text[b - 1 : c + 1] in ("[at]", "(at)")
            if marked and (text[b].isalnum() or text[b] in "])") and not text[c : c + 1].isalnum():
                found.append(Segment(first, last + 1, a, c, _features(text, a, c)))
    return len(atoms), sorted(found, key=lambda x: x.last)


def _example(rng: random.Random) -> tuple[str, list[Span]]:
    """A generated sentence with its personal data. All of it is made up."""

    def number(size: int) -> str:
        return "".join(rng.choices("0123456789", k=size))

    def word() -> str:
        return "".join(rng.choices("abdeghilmnoprstu", k=rng.randint(2, 9)))

    def card() -> str:
        body = number(15)
        digits = next(body + d for d in "0123456789" if _luhn(body + d))
        return rng.choice(("", " ", "-")).join(digits[k : k + 4] for k in range(0, 16, 4))

    def grouped(size: int) -> str:
        return rng.choice(("-", " ", ".")).join((number(3), number(size)))

    personal = {
        "email": (
            lambda: f"{word()}.{number(2)}@{word()}.{word()}",
            lambda: f"{word()}@{word()}.{word()}.com",
            lambda: f"{word()} [at] {word()} [dot] com",
            lambda: f"{word()}(at){word()}.org",
        ),
        "ip": (lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),),
        "card": (card,),
        "phone": (
            lambda: f"+{rng.randint(1, 99)} ({number(3)}) {grouped(4)}",
            lambda: f"({number(3)}) {grouped(4)}",
            lambda: f"+{number(11)}",
        ),
        "account": (
            lambda: f"{rng.choice(('DE', 'FR', 'ES'))}{number(2)} {number(4)} {number(4)} {number(4)} {number(4)} {number(2)}",
            lambda: next(n for n in iter(lambda: number(16), None) if not _luhn(n)),
        ),
    }
    other = (
        lambda: number(rng.randint(1, 6)),
        lambda: f"{rng.randint(1900, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
        lambda: f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.{rng.randint(1900, 2030)}",
        lambda: f"{rng.randint(0, 9)}.{rng.randint(0, 20)}",
        lambda: f"{number(2)}:{number(2)}",
        lambda: f"{number(3)},{number(3)},{number(3)}",
        lambda: " ".join(number(rng.randint(1, 4)) for _ in range(rng.randint(2, 6))),
        lambda: f"{word()}{number(4)}{word()}",
        lambda: f"@{word()}",
        lambda: f"{number(4)}-{number(4)}",
    )
    cues = dict(zip(KINDS, ("email", "server", "card", "phone", "account")))
    text, spans = word(), []
    for _ in range(rng.randint(1, 3)):
        text += " " + " ".join(word() for _ in range(rng.randint(1, 3))) + " "
        if rng.random() < 0.5:
            kind = rng.choice(KINDS)
            text += f"{cues[kind]}: " if rng.random() < 0.3 else ""
            value = rng.choice(personal[kind])()
            spans.append(Span(kind, len(text), len(text) + len(value)))
        else:
            value = rng.choice(other)()
        text += value + rng.choice(("", "", ".", ",", "!!"))
    return f"{text} {word()}", spans


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


@lru_cache(maxsize=1)
def trained_weights(examples: int = 400, steps: int = 40, seed: int = 7) -> np.ndarray:
    """Feature weights for each kind, which maximise the likelihood of generated examples."""
    rng = random.Random(seed)
    cases = []
    for _ in range(examples):
        text, spans = _example(rng)
        atoms, segments = _segments(text, 0, len(text))
        x = np.zeros((len(segments), N_FEATURES))
        truth = np.zeros((len(segments), len(KINDS)))
        for k, segment in enumerate(segments):
            x[k, list(segment.features)] = 1
            for span in spans:
                if (segment.start, segment.end) == span[1:]:
                    truth[k, KINDS.index(span.kind)] = 1
        if segments:
            cases.append((atoms, [s[:2] for s in segments], x, truth))
    weights = np.zeros((N_FEATURES, len(KINDS)))
    speed = np.full_like(weights, 1e-6)
    for _ in range(steps):
        slope = -0.02 * weights
        for atoms, segments, x, truth in cases:
            scores = x @ weights
            totals = np.logaddexp.reduce(scores, axis=1)
            # Sums over all segmentations of the atoms before and after each boundary.
            into: list[list[tuple[int, float]]] = [[] for _ in range(atoms + 1)]
            out: list[list[tuple[int, float]]] = [[] for _ in range(atoms + 1)]
            for (first, last), total in zip(segments, totals.tolist()):
                into[last].append((first, total))
                out[first].append((last, total))
            ahead, behind = [0.0] * (atoms + 1), [0.0] * (atoms + 1)
            for k in range(1, atoms + 1):
                ahead[k] = _log_sum([ahead[k - 1], *(ahead[a] + s for a, s in into[k])]) if into[k] else ahead[k - 1]
            for k in range(atoms - 1, -1, -1):
                behind[k] = _log_sum([behind[k + 1], *(behind[b] + s for b, s in out[k])]) if out[k] else behind[k + 1]
            around = np.array([ahead[a] + behind[b] for a, b in segments]) - ahead[atoms]
            slope += x.T @ (truth - np.exp(scores + around[:, None]))
        speed += slope**2
        weights += 0.5 * slope / np.sqrt(speed)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The likeliest segmentation's spans. Only parts of the text around digits and at signs can
    hold any, and such parts are solved one by one."""
    parts: list[list[int]] = []
    for mark in _MARK.finditer(text):
        if parts and mark.start() - parts[-1][1] <= 64:
            parts[-1][1] = mark.end()
        else:
            parts.append([mark.start(), mark.end()])
    found = []
    for start, end in parts:
        # Whole words to both sides.
        start, end = max(0, start - 32), min(len(text), end + 32)
        atoms, segments = _segments(text, start, end)
        best = [0.0] * (atoms + 1)
        choice: list[tuple[int, Span] | None] = [None] * (atoms + 1)
        at = 0
        for k in range(1, atoms + 1):
            best[k] = best[k - 1]
            while at < len(segments) and segments[at].last == k:
                segment = segments[at]
                scores = weights[list(segment.features)].sum(axis=0)
                kind = int(scores.argmax())
                if best[segment.first] + scores[kind] > best[k]:
                    best[k] = best[segment.first] + float(scores[kind])
                    choice[k] = (segment.first, Span(KINDS[kind], segment.start, segment.end))
                at += 1
        k = atoms
        while k:
            if choice[k]:
                k, span = choice[k]
                found.append(span)
            else:
                k -= 1
    return found


def personal_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The strict spans, and those that the random field adds beside them."""
    strict = strict_spans(text)
    taken = sorted((s.start, s.end) for s in strict)
    added = [s for s in field_spans(text, weights) if not any(a < s.end and s.start < b for a, b in taken)]
    return strict, added


def _marked(texts: pa.Array) -> pa.Array:
    """Whether a text has any sign that personal data has."""
    return pc.fill_null(pc.match_substring_regex(texts, r"[0-9@]|\[at\]|\(at\)"), False)


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with two more columns: ``strict_spans`` and ``added_spans``, by kind and place."""
    ship_package(docs.sparkSession)
    weights = trained_weights()
    docs = docs.drop("strict_spans", "added_spans")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def ordered(spans: list[Span]) -> list[dict]:
            return [s._asdict() for s in sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))]

        for batch in batches:
            texts = batch.column(text_col)
            strict: list[list[dict]] = [[] for _ in range(len(texts))]
            added: list[list[dict]] = [[] for _ in range(len(texts))]
            for row in np.flatnonzero(_marked(texts).to_numpy(zero_copy_only=False)).tolist():
                strict[row], added[row] = map(ordered, personal_spans(texts[row].as_py(), weights))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(strict, kind), pa.array(added, kind)],
                [*batch.schema.names, "strict_spans", "added_spans"],
            )

    none = F.array().cast(_SPANS)
    schema = docs.select("*", none.alias("strict_spans"), none.alias("added_spans")).schema
    return docs.mapInArrow(search, schema)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with the kind of each span in its place. Of overlapping spans the first is named, and all of
    their text goes."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, s.end, s.kind)):
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in brackets."""
    ship_package(docs.sparkSession)
    weights = trained_weights()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            marked = _marked(texts)
            changed = []
            for text in texts.filter(marked):
                strict, added = personal_spans(text.as_py(), weights)
                changed.append(redacted(text.as_py(), strict + added))
            texts = pc.replace_with_mask(texts, marked, pa.array(changed, texts.type))
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, texts)

    return docs.mapInArrow(clean, docs.schema)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    docs = read_table(spark, tables, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = find_personal_data(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    order = {kind: k for k, kind in enumerate(KINDS)}
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    merged = F.array_sort(
        F.transform(
            F.concat("strict_spans", "added_spans"),
            lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    return found.select(
        "doc_id",
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(_span_list(F.col("strict_spans")).cast("binary"), 256).alias("base_sha256"),
        _span_list(merged).alias("spans"),
    )
