"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.llm.words import slices

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_HEAD = re.compile(r"\b[A-Z]{2}[0-9]{2}")
#: What follows the head of an account number in a country without a known length.
IBAN_REST = re.compile(r"(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
#: Characters of an account number by country.
IBAN_LENGTHS = {
    entry[:2]: int(entry[2:])
    for entry in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 "
        "EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 "
        "KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 "
        "PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 "
        "UA29 VA22 VG24 XK20 YE30"
    ).split()
}
IBAN_RESTS = {
    country: re.compile(rf"(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}\x20?[A-Z0-9]{{{length % 4}}}(?<!\x20)\b")
    for country, length in IBAN_LENGTHS.items()
}
DIGITS = re.compile(r"[0-9]")

#: By kind, in output order: the score of a confirmed match, and the words nearby that raise it.
KINDS = {
    "email": (0.8, ("mail", "contact", "write")),
    "ip": (0.5, ("ip", "address", "server", "host")),
    "card": (0.7, ("card", "visa", "credit", "payment")),
    "phone": (0.6, ("phone", "call", "tel", "mobile")),
    "iban": (0.7, ("iban", "bank", "account", "transfer")),
}
NEARBY_CHARS, NEARBY_SCORE = 40, 0.2

SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[::-1][::2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[::-1][1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number's check digits are right."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, found from their ``@`` so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_CHARS))
        match = DOMAIN.match(text, at) if start < at else None
        free = match.end() if match else at + 1
        if match:
            yield Span("email", start, free)
        at = text.find("@", free)


def numbers(text: str) -> Iterator[Span]:
    """IP addresses, then cards, then phone numbers."""
    for m in IP.finditer(text):
        # Leading zeros are cut first: a part may be longer than the numbers that Python reads.
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield Span("ip", *m.span())
    for m in CARD.finditer(text):
        digits = "".join(DIGITS.findall(m[0])) if m.end() - m.start() <= 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield Span("card", *m.span())
    for m in PHONE.finditer(text):
        if 9 <= len(DIGITS.findall(m[0])) <= 15:
            yield Span("phone", *m.span())


def accounts(text: str) -> Iterator[Span]:
    """Account numbers, each as long as its country has them, whatever follows."""
    free = 0
    for head in IBAN_HEAD.finditer(text):
        rest = IBAN_RESTS.get(head[0][:2], IBAN_REST).match(text, head.end()) if head.start() >= free else None
        account = (head[0] + rest[0]).replace(" ", "") if rest else ""
        if 15 <= len(account) <= 34 and mod97(account):
            free = rest.end()
            yield Span("iban", head.start(), free)


def personal_data(text: str) -> list[Span]:
    """All confirmed spans of a text, by kind as in ``KINDS``, then by start; kinds may overlap each other."""
    found = list(emails(text)) if "@" in text else []
    if DIGITS.search(text):
        found += [*numbers(text), *accounts(text)]
    return found


def score(text: str, span: Span) -> float:
    """How surely a span is personal data: its kind's score, raised by telling words around it."""
    base, words = KINDS[span.kind]
    around = text[max(0, span.start - NEARBY_CHARS) : span.start] + " " + text[span.end : span.end + NEARBY_CHARS]
    return base + NEARBY_SCORE * any(word in words for word in re.findall("[a-z]+", around.lower()))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            spans = []
            for text in part.column("text").to_pylist():
                found = personal_data(text) if text else []
                spans.append([{**s._asdict(), "score": score(text, s)} for s in found])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, spans)`` for every row: ``array<struct<kind, start, end, score>>``, positions in characters.

    ``score`` says how surely a span is personal data, from its kind and the
    words around it; all confirmed spans are returned, so that a reader may
    choose from which score on to act.  Null texts have no spans.  The time
    grows with the length of a text, whatever it consists of.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_find, "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>")
