"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Regular expressions propose spans of five kinds.  Validators confirm them: the
Luhn sum for payment cards, the mod-97 rule for IBANs, number ranges for IP
addresses, the digit count for phone numbers.  Each confirmed span has a score,
which words nearby such as "card" or "tel" raise.

All patterns run in time proportional to the text, also on long runs of letters
or digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})\b")
_APART = re.compile(r"[^0-9A-Z]")

#: Score of a confirmed span without context, and words that raise it by RAISE.
PRIOR = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}
RAISE = 0.1
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|credit|pay", re.I),
    "phone": re.compile(r"phone|tel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|bank|account|transfer", re.I),
}
NEARBY = 40


def luhn(digits: str) -> bool:
    """Whether the Luhn sum of a string of digits ends in 0."""
    back = [int(c) for c in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without spaces leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _in_byte(number: str) -> bool:
    """Whether a number of any length, with any leading zeros, is at most 255."""
    digits = number.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses.  Every ``@`` is tried with the run of address
    characters before it, which is where the leftmost match begins."""
    end = last = 0
    at = text.find("@")
    while at >= 0:
        before = text[max(end, last) : at]
        start = at - (len(before) - len(before.rstrip(_LOCAL)))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        last = at + 1
        at = text.find("@", max(end, last))


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of every confirmed span, by kind as in
    :data:`KINDS`, then by start; positions count characters."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_in_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _APART.sub("", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_APART.sub("", m[0])) <= 15]
    for m in _IBAN.finditer(text):
        groups = m[0]
        while len(account := _APART.sub("", groups)) >= 15:
            if len(account) <= 34 and mod97(account):
                found.append(("iban", m.start(), m.start() + len(groups)))
                break
            groups = groups.rpartition(" ")[0]
    return [(k, a, b, round(PRIOR[k] + RAISE * bool(CONTEXT[k].search(text[max(0, a - NEARBY) : a] + " " + text[b : b + NEARBY])), 2)) for k, a, b in found]


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, spans`` of every row of ``docs``; ``spans`` is an array of
    ``kind, start, end, score`` in the order of :func:`spans`.  Null and empty
    texts have none; repeated rows are each reported."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in spans(t.as_py() or "")] for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(rows, pa.list_(span))], ["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, spans array<struct<kind:string,start:long,end:long,score:double>>").withColumnRenamed("key", key)
