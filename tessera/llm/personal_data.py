"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card numbers and
phone numbers.  They miss data in company, such as two card numbers in a row.
The random field scores whole candidate spans of neighbouring words (length,
digits, checksum, separators) and a dynamic program picks boundaries and kinds
together.  It learns from what the patterns find in a bounded sample, and adds
spans where the patterns found none.  Secrets, such as access tokens, are found
by the field alone: it learns their look from those that stand behind a name
like "token", and then finds them anywhere.  Digests look the same and count too.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = (*KINDS, "secret")
Span = tuple[str, int, int]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
SPACE = re.compile(r"[ \n\t\r]")
NAMED_SECRET = re.compile(r"(?i)(?:token|secret|password|key)[\"' ]*[:=][\"' ]*([A-Za-z0-9_+/=-]{15,}[A-Za-z0-9])")
LETTER_MEETS_DIGIT = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")

# Words of one span at most, and texts that the field learns from, about.
MAX_WORDS = 5
# Words whose candidate spans are scored at a time; bounds the memory that a long run takes.
BLOCK_WORDS = 1000
TRAINING_TEXTS = 20_000
TRAINING_STRETCHES = 1_500
# Characters before a stretch in which a secret's name is looked for.
NAME_CHARS = 20


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _byte_parts(address: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in address.split("."))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed data, leftmost and non-overlapping within a kind; in the order of KINDS, then of the text."""
    spans: list[Span] = []
    free = before = 0
    at = text.find("@")
    while at >= 0:
        begin = max(free, before)
        start = begin + len(text[begin:at].rstrip(LOCAL_PART))
        before = at + 1
        if start < at and (m := DOMAIN.match(text, at)):
            spans.append(("email", start, m.end()))
            free = m.end()
        at = text.find("@", max(free, before))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if _byte_parts(m[0])]
    spans += [("card", *m.span()) for m in CARD.finditer(text)
              if len(m[0]) >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an at sign, as word boundaries."""
    run: list[tuple[int, int]] = []
    at = 0
    while m := SIGN.search(text, at):
        start = max(text.rfind(c, at, m.start()) for c in " \n\t\r") + 1 or at
        end = space.start() if (space := SPACE.search(text, m.end())) else len(text)
        if run and start - run[-1][1] > 1:
            yield run
            run = []
        run.append((start, end))
        at = end
    if run:
        yield run


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """Without punctuation around; a plus sign may lead, and a bracket that closes again."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    if text.find(")", start, end) < 0:
        while start < end and not (text[start].isalnum() or text[start] == "+"):
            start += 1
    return start, end


def features(span: str) -> list[float]:
    """What the field sees of a candidate span as a whole."""
    digits = _digits(span)
    n, odd = len(digits), sum(not (c.isdigit() or c in " ().+-") for c in span)
    mixed = len(span) >= 16 and not SPACE.search(span) and "@" not in span and 8 * len(LETTER_MEETS_DIGIT.findall(span)) >= len(span)
    return [float(x) for x in (
        1, "@" in span[1:-1] and "." in span[span.rfind("@"):], span.count("@") > 1 or ("@" in span and " " in span),
        bool(IP.fullmatch(span)) and _byte_parts(span), 16 <= n <= 19 and not odd, 16 <= n <= 19 and not odd and luhn(digits),
        n > 19 and not odd, 8 <= n <= 15 and not odd, n < 8 and not odd, span[:1] == "+", "(" in span and ")" in span and not odd, odd > 0, mixed)]


FEATURES = len(features("0"))


def candidates(text: str, words: list[tuple[int, int]]) -> tuple[list[tuple[int, int, int, int]], np.ndarray]:
    """Spans (first word, word after, start, end) of up to MAX_WORDS words, and their features."""
    found = []
    for i in range(len(words)):
        for j in range(i + 1, min(i + MAX_WORDS, len(words)) + 1):
            start, end = _trim(text, words[i][0], words[j - 1][1])
            if j == i + 1:  # a value may follow its name without a space
                start = max(start, *(text.rfind(c, start, end) + 1 for c in "=\"'"))
            if start < end:
                found.append((i, j, start, end))
    return found, np.array([features(text[s:e]) for _, _, s, e in found]).reshape(-1, FEATURES)


def _train(stretch: list[tuple[str, list[Span]]], rounds: int = 150, step: float = 2.0) -> np.ndarray:
    """Weights [kind, feature] that maximise the likelihood of the labelled segmentations."""
    weights = np.zeros((len(FIELD_KINDS), FEATURES))
    cases = []
    for text, spans in stretch:
        words = [w for run in stretches(text) for w in run]
        found, seen = candidates(text, words)
        gold = np.zeros((len(found), len(FIELD_KINDS)))
        for kind, start, end in spans:
            for c, (_, _, s, e) in enumerate(found):
                gold[c, FIELD_KINDS.index(kind)] += (s, e) == (start, end)
        if found:
            cases.append((len(words), found, seen, gold))
    for r in range(rounds if cases else 0):
        slope = np.zeros_like(weights)
        for n, found, seen, gold in cases:
            score = np.exp(np.clip(seen @ weights.T, -30, 30))
            total = score.sum(1).tolist()
            ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
            for k in range(n):  # a word outside any span has weight 1
                ahead[k + 1] = ahead[k] + sum(ahead[i] * t for (i, j, _, _), t in zip(found, total) if j == k + 1)
            for k in range(n - 1, -1, -1):
                behind[k] = behind[k + 1] + sum(behind[j] * t for (i, j, _, _), t in zip(found, total) if i == k)
            around = np.array([ahead[i] * behind[j] for i, j, _, _ in found]) / ahead[n]
            slope += (gold - score * around[:, None]).T @ seen
        weights += step / (1 + r / 30) * (slope / len(cases) - 0.0005 * weights)
    return weights


def field_spans(text: str, weights: np.ndarray, taken: list[Span]) -> list[Span]:
    """The best segmentation's spans that touch none of ``taken``."""
    added: list[Span] = []
    taken = sorted(taken, key=lambda t: t[1])
    starts, ends = [s for _, s, _ in taken], list(accumulate((e for _, _, e in taken), max))

    def is_free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    for words in stretches(text):
        if not any(is_free(*w) for w in words):
            continue
        best: list[tuple[float, int, Span | None]] = [(0.0, 0, None)]
        for block in range(0, len(words), BLOCK_WORDS):
            first = max(0, block - MAX_WORDS + 1)  # a span may begin in the block before
            found, seen = candidates(text, words[first:block + BLOCK_WORDS])
            scores = seen @ weights.T
            by_end: dict[int, list[int]] = {}
            for c, (_, j, s, e) in enumerate(found):
                if is_free(s, e):
                    by_end.setdefault(first + j, []).append(c)
            for k in range(block + 1, min(block + BLOCK_WORDS, len(words)) + 1):
                options = [(best[k - 1][0], k - 1, None)]
                for c in by_end.get(k, []):
                    i, _, s, e = found[c]
                    kind = int(scores[c].argmax())
                    options.append((best[first + i][0] + float(scores[c, kind]), first + i, (FIELD_KINDS[kind], s, e)))
                best.append(max(options, key=lambda o: o[0]))
        k = len(words)
        while k:
            _, before, span = best[k]
            added += [span] if span else []
            k = before
    return added


def train_field(docs: DataFrame, text: str = "text", texts: int = TRAINING_TEXTS,
                most: int = TRAINING_STRETCHES) -> np.ndarray:
    """Learn weights from stretches of a bounded sample of texts, labelled by the patterns and by secrets' names."""
    rows = docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    share = min(1.0, texts / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def with_name(t: str, words: list[tuple[int, int]]) -> str:
        start, end = words[0][0], words[-1][1]
        name = t[max(0, start - NAME_CHARS):start]
        return t[start - len(name) if NAMED_SECRET.search(name + t[start:end]) and not SIGN.search(name) else start:end]

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"stretch": [with_name(t, w) for t in frame.text for w in stretches(t) if len(w) <= 12]})

    found = (sample.mapInPandas(cut, "stretch string").distinct()
             .orderBy(F.xxhash64("stretch"), "stretch").limit(most).toPandas().stretch)
    return _train([(t, pattern_spans(t) + [("secret", *m.span(1)) for m in NAMED_SECRET.finditer(t)]) for t in found])


def written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def with_personal_data(docs: DataFrame, weights: np.ndarray, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Personal data of every whole text: ``(id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``.

    The counts and the digest are of the spans that the patterns find;
    ``spans`` has these and those that the field adds, as ``kind:start:end``
    in code points, by kind and start.  A null text counts as empty.  Repeated
    rows stay; other columns are not read.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for t in frame.text:
                base = pattern_spans(t) if SIGN.search(t) else []
                added = field_spans(t, weights, base) if SIGN.search(t) else []
                every = sorted(base + added, key=lambda s: (FIELD_KINDS.index(s[0]), s[1]))
                counts = [sum(k == kind for k, _, _ in base) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(every)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "id", frame.id.array)
            yield out

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return (rows.mapInPandas(find, f"id {kind}, {counts}, base_sha256 string, spans string")
            .withColumnRenamed("id", id_column))
