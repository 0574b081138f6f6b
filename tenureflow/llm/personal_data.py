"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenureflow.llm.common import whole_text
from tenureflow.session import ship_package

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Words near a span that make its kind likelier.
CONTEXT = {
    "email": ("mail", "contact", "write to"),
    "ip": ("address", "server", "host"),
    "card": ("card", "visa", "payment", "credit"),
    "phone": ("phone", "call", "mobile", "tel"),
    "iban": ("iban", "account", "bank"),
    "identity": ("ssn", "social security", "identity", "national id"),
}
# Score of a well-formed span before its context counts; the checksum is worth the difference.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "identity": 0.4}
KINDS = tuple(SCORES)


def luhn(digits: str) -> bool:
    """The checksum of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _account(words: str) -> int:
    """Length of the longest run of whole words from the start that is an account number, or 0."""
    while len(compact := words.replace(" ", "")) >= 15:
        if mod97(compact):
            return len(words)
        words = words.rpartition(" ")[0]
    return 0


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers from left to right; a candidate may reach into the next number, so only what is confirmed is skipped."""
    at = 0
    while m := ACCOUNT.search(text, at):
        length = _account(m[0])
        at = m.start() + (length or 1)
        if length:
            yield m.start(), at


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The longest local part before each @ that a domain follows, not reaching into the last match."""
    last = 0
    for m in DOMAIN.finditer(text):
        at, width = m.start(), 64
        while True:
            part = text[max(last, at - width):at]
            local = len(part) - len(part.rstrip(LOCAL_PART))
            if local < len(part) or at - width <= last:
                break
            width *= 4
        if local:
            yield at - local, (last := m.end())


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every confirmed span, by kind and then start.

    Matches of one kind do not overlap. A match whose check fails is dropped whole,
    except that an account number may begin at any later word of it.
    A number in the form of an identity number counts only near a word for it.
    """
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    found += [("iban", *span) for span in _accounts(text)]
    found += [("identity", *m.span()) for m in IDENTITY.finditer(text)]
    scored = []
    for kind, a, b in found:
        near = (text[max(0, a - 60):a] + " " + text[b:b + 30]).lower()
        score = SCORES[kind] + (0.1 if kind != "identity" else 0.4) * any(w in near for w in CONTEXT[kind])
        if score >= 0.5:
            scored.append((kind, a, b, round(score, 2)))
    return scored


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of (kind, start, end, score).

    Positions count code points, the end is exclusive. NULL text counts as empty.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, score: double>>")
