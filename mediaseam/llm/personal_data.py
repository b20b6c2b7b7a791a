"""Personal data in texts: usual written forms, and what a character tagger adds.

The tagger learns from the usual forms themselves, also set next to each other,
and so finds the ones that patterns miss because they run into their
neighbours. Only the surroundings of digits and at signs are tagged: no kind of
span can do without them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents, fitted, hashed_share
from mediaseam.llm.personal_data_patterns import KINDS, luhn, usual_forms
from mediaseam.llm.tagger import Tagger

WINDOW, STEP = 96, 48
# Characters on either side of the digits and at signs that are tagged with them.
AROUND = 24
_ZONE = re.compile(r"[0-9@](?:.{0,%d}[0-9@])*" % AROUND, re.S)
# Symbols of the tagger: 0 pads, then these, digits, lower, upper and other characters.
_OWN = "@.+-() _%=\"':/,\n"
_DIGIT, _LOWER, _UPPER, _OTHER = range(len(_OWN) + 1, len(_OWN) + 5)
_SYMBOL = np.full(128, _OTHER)
_SYMBOL[48:58], _SYMBOL[97:123], _SYMBOL[65:91] = _DIGIT, _LOWER, _UPPER
_SYMBOL[[ord(c) for c in _OWN]] = range(1, len(_OWN) + 1)

Span = tuple[int, int, int]


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, _SYMBOL[np.minimum(codes, 127)], _OTHER)


def zones(text: str) -> list[tuple[int, int]]:
    return [(max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)) for m in _ZONE.finditer(text)]


def examples(texts: list[str], seed: int = 1, pairs: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags: 0 outside, 2k + 1 where a span of kind k begins, 2k + 2 inside it."""
    rng = np.random.default_rng(seed)
    rows: list[tuple[str, list[Span]]] = []
    forms: list[tuple[int, str]] = []
    for text in texts:
        spans = usual_forms(text)
        forms += [(k, text[a:b]) for a, k, b in spans]
        for low, high in zones(text):
            for at in range(low, max(low + 1, high - STEP), STEP):
                inside = [(a - at, k, b - at) for a, k, b in spans if at <= a and b <= at + WINDOW]
                if not any(a < at < b or a < at + WINDOW < b for a, _, b in spans):
                    rows.append((text[at:at + WINDOW], inside))
    plain = [t for t, spans in rows if not spans]
    for _ in range(pairs if forms else 0):
        before = (plain[rng.integers(len(plain))] if plain else "")[:int(rng.integers(0, 20))]
        made, spans = before + " " * bool(before), []
        for i in rng.integers(len(forms), size=2):
            kind, form = forms[i]
            spans.append((len(made), kind, len(made) + len(form)))
            made += form + " "
        if len(made) <= WINDOW:
            rows.append((made + (plain[rng.integers(len(plain))] if plain else "")[:WINDOW - len(made)], spans))
    x, y = np.zeros((2, len(rows), WINDOW), int)
    for i, (text, spans) in enumerate(rows):
        x[i, :len(text)] = symbols(text)
        for a, k, b in spans:
            y[i, a:b] = 2 * k + 2
            y[i, a] = 2 * k + 1
    return x, y


def fit_tagger(texts: list[str], most: int = 1800) -> Tagger | None:
    """A tagger fitted to at most ``most`` windows; none if the texts show no personal data."""
    x, y = examples(texts)
    if not y.any():
        return None
    # All windows with spans first, then others.
    order = np.random.default_rng(2).permutation(len(x))
    order = order[np.argsort(~y[order].any(1), kind="stable")]
    some = int(y.any(1).sum())
    order = np.concatenate([order[:some][:2 * most // 3], order[some:]])[:most]
    return Tagger(_OTHER + 1, 2 * len(KINDS) + 1).fit(x[order], y[order])


def plausible(kind: int, form: str) -> bool:
    """Whether a tagged stretch can be what its tag says."""
    digits = re.sub("[^0-9]", "", form)
    if kind == 0:
        return bool(re.fullmatch(r"[^\s@]+\s?@\s?[^\s@]+\.[^\s@]+", form))
    if kind == 1:
        parts = form.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 14 <= len(digits) <= 19 and not re.search("[^0-9 -]", form) and luhn(digits)
    return 10 <= len(digits) <= 15 and not re.search(r"[^0-9+(). -]", form)


def tagged(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger sees in each text.

    Windows overlap by half. Every character gets the mean of its windows'
    scores, and one path of tags is then chosen for the whole stretch.
    """
    places = [(i, low, high) for i, text in enumerate(texts) for low, high in zones(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(places), 512):
        part = places[first:first + 512]
        starts = [range(low, max(low + 1, high - STEP), STEP) for _, low, high in part]
        x = np.zeros((sum(map(len, starts)), WINDOW), int)
        codes, row = [], 0
        for (i, low, high), at in zip(part, starts):
            code = symbols(texts[i][low:high])
            for a in at:
                piece = code[a - low:a - low + WINDOW]
                x[row, :len(piece)] = piece
                row += 1
        different, which = np.unique(x, axis=0, return_inverse=True)
        score = np.concatenate([tagger.emissions(different[k:k + 512]) for k in range(0, len(different), 512)])[which.ravel()]
        row = 0
        for (i, low, high), at in zip(part, starts):
            total, times = np.zeros((high - low, score.shape[2])), np.zeros((high - low, 1))
            for a in at:
                size = min(WINDOW, high - a)
                total[a - low:a - low + size] += score[row, :size]
                times[a - low:a - low + size] += 1
                row += 1
            tags = tagger.best(total / times)
            begins = np.flatnonzero((tags > 0) & ((tags % 2 == 1) | (np.append(0, tags[:-1]) == 0)))
            for a in begins:
                kind, b = (tags[a] - 1) // 2, a + 1
                while b < len(tags) and tags[b] == 2 * kind + 2:
                    b += 1
                found[i].append((low + int(a), int(kind), low + int(b)))
    return found


def find_spans(texts: list[str], tagger: Tagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """Usual forms of each text, and those with the tagger's further spans, in order."""
    usual = [usual_forms(t) for t in texts]
    if tagger is None:
        return usual, usual
    busy = [i for i, t in enumerate(texts) if _ZONE.search(t)]
    every = list(usual)
    for i, more in zip(busy, tagged(tagger, [texts[i] for i in busy])):
        new = [(a, k, b) for a, k, b in more if plausible(k, texts[i][a:b]) and not any(a < d and c < b for c, _, d in usual[i])]
        every[i] = sorted(usual[i] + new)
    return usual, every


def personal_data_tagger(docs: DataFrame, max_docs: int = 3000, max_chars: int = 20_000) -> Tagger | None:
    """A tagger fitted to about ``max_docs`` different texts that hold digits or at signs."""
    rows = docs.select("text").where((F.length("text") <= max_chars) & F.col("text").rlike("@|[0-9]{3}"))
    return fitted(hashed_share(rows, F.col("text"), max_docs).distinct(), lambda found: fit_tagger(sorted(found["text"])))


def find_personal_data(docs: DataFrame, tagger: Tagger | None, redact: bool = False) -> DataFrame:
    """``docs`` with ``personal``: ``usual`` and ``spans``, lists of ``kind``, ``start`` and ``end``.

    ``usual`` holds the forms that patterns match, ``spans`` those and what the
    tagger adds; offsets count code points, the end excluded. With ``redact``
    every span in ``text`` gives way to its kind in brackets. Null and empty
    texts have no spans and stay as they are; texts of any length are searched
    whole, and equal texts get equal spans. Other columns stay; one named
    ``personal`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    docs = docs.drop("personal")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def lists(found: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found], pa.list_(span))

    def cleaned(text: str | None, spans: list[Span]) -> str | None:
        parts, at = [], 0
        for a, k, b in spans:
            if b > at:
                parts += [text[at:max(a, at)], f"[{KINDS[k]}]"]
                at = b
        return "".join([*parts, text[at:]]) if parts else text

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                given = part.column("_text").to_pylist()
                usual, every = find_spans([t or "" for t in given], model.value)
                columns = [part.column("_row"), lists(usual), lists(every)]
                if redact:
                    columns.append(pa.array([cleaned(t, s) for t, s in zip(given, every)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["_row", "usual", "spans", "_clean"][:len(columns)])

    kept = [c for c in docs.columns if c != "text"]
    row = F.struct(F.lit(0).alias("_"), *kept).alias("_row")
    kinds = docs.select(row).schema[0].dataType.simpleString()
    one = "array<struct<kind: string, start: bigint, end: bigint>>"
    text = F.col("_clean") if redact else F.col("_row._text")
    if not redact:
        row = F.struct(F.lit(0).alias("_"), *kept, F.col("text").alias("_text")).alias("_row")
        kinds = docs.select(row).schema[0].dataType.simpleString()
    found = docs.select(row, F.col("text").alias("_text")).mapInArrow(
        find, f"_row {kinds}, usual {one}, spans {one}" + ", _clean string" * redact)
    return found.select(*[text.alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns],
                        F.struct("usual", "spans").alias("personal"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the personal data of every document."""
    docs = documents(spark, base).select("doc_id", "text")
    found = find_personal_data(docs, personal_data_tagger(docs))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                              s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal.usual", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(line(F.col("personal.usual")), 256).alias("base_sha256"),
                        line(F.col("personal.spans")).alias("spans"))
