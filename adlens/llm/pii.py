"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds with a fixed definition; all their spans are reported.
FIXED_KINDS = ("email", "ip", "card", "phone")
#: All kinds, in the order in which spans with one start are listed.
KINDS = (*FIXED_KINDS, "iban", "local_phone")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account number by country.
IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18
FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21
LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24
SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30
""".split()}
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")

#: Words that make a kind likelier when they stand just before a span.
CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact", "correo"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "karte", "tarjeta", "carte"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "teléfono", "téléphone"),
}
#: The score of a confirmed span without a context word. A pattern that no checksum confirms starts low.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.2}
CONTEXT_GAIN, CONTEXT_CHARS = 0.5, 40
CONTEXT_WORD = re.compile(r"(?<![\w-])[\w-]+")
#: Other kinds are reported from this score on.
LEAST_SCORE = 0.5


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def ibans(text: str):
    """Account numbers cut to the length of their country, since words in capitals may follow; others end with any group."""
    m = IBAN.search(text)
    while m:
        ends = [i + 1 for i in range(m.start(), m.end()) if text[i] != " "]
        length = IBAN_LENGTHS.get(m.group()[:2])
        ends = ends[length - 1:length] if length else ends[:11:-1]
        whole = (e for e in ends if not (text[e:e + 1].isascii() and text[e:e + 1].isalnum()) and mod97(text[m.start():e].replace(" ", "")))
        end = next(whole, None)
        if end:
            yield m.start(), end
        m = IBAN.search(text, end or m.start() + 1)


def emails(text: str):
    """Addresses found from their @ signs outwards, so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def proposals(text: str):
    yield from (("email", a, b) for a, b in emails(text))
    if re.search("[0-9]", text) is None:
        return
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            yield "phone", *m.span()
    yield from (("iban", a, b) for a, b in ibans(text))
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def spans_of(text: str | None) -> list[dict]:
    """Spans of a whole text by start and kind; offsets count code points, the end excluded."""
    found = []
    for kind, start, end in proposals(text or ""):
        before = CONTEXT_WORD.findall(text, max(0, start - CONTEXT_CHARS), start)
        score = PRIOR[kind] + CONTEXT_GAIN * (1 - PRIOR[kind]) * any(w.lower() in CONTEXT[kind] for w in before)
        if kind in FIXED_KINDS or score >= LEAST_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def find_spans(text: Column) -> Column:
    """The personal data of a text column; null and empty texts have none."""
    @F.pandas_udf(SPAN_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(spans_of, na_action=None)

    return find(text)


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans go as one."""
    if text is None:
        return None
    parts, done = [], 0
    for span in spans_of(text):
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"[{span['kind'].upper()}]"]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def redacted(text: Column) -> Column:
    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action=None)

    return replace(text)


def joined(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")
