"""Personal data in texts. All addresses, numbers and accounts are made up for these tests."""

import random
import re

from pyspark.sql import functions as F

from adlens.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute(text):
    return sorted(((m.start(), list(PATTERNS).index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m.group())))


def test_fixed_kinds_equal_plain_patterns():
    rnd = random.Random(2)
    alphabets = ("a.@-_b1", "0123. ", "+1 (2)-.3x", "4 -0a", "a@b.c, 1.2.3.4 +49")
    texts = ["".join(rnd.choice(a) for _ in range(60)) for a in alphabets for _ in range(1500)]
    texts += ["4111 1111 1111 1111", "x@y.zz", "write to a.b@mail.example.com_x@y.org now", "é🙂 10.0.0.255 1.2.3.256", "+1 (555) 010-9999"]
    for text in texts:
        got = [(s["start"], pii.KINDS.index(s["kind"]), s["end"]) for s in pii.spans_of(text) if s["kind"] in PATTERNS]
        assert got == brute(text), text


def test_checksums_and_context_decide_the_other_kinds():
    def kinds(text):
        return [s["kind"] for s in pii.spans_of(text)]

    assert kinds("pay to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds("pay to GB83 WEST 1234 5698 7654 32 today") == []
    assert kinds("call 555-0100-9999 now") == ["local_phone"]
    assert kinds("the hotel " + "x" * 35 + " 555-0100-9999") == []  # the context begins inside a word
    assert kinds("part 555-0100-9999 now") == []
    near, far = (pii.spans_of(t)[0]["score"] for t in ("server 10.1.2.3", "version 10.1.2.3"))
    assert near > far


def test_account_numbers_end_before_words_in_capitals():
    spanish, german, belgian = "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "BE68 5390 0754 7034"
    assert pii.redact(f"{spanish} BIC CAIXESBB") == "[IBAN] BIC CAIXESBB"
    assert pii.redact(f"{belgian} {spanish} {german} PAID") == "[IBAN] [IBAN] [IBAN] PAID"
    assert pii.redact(f"REF AB12 3456 {belgian} NOTE") == "REF AB12 3456 [IBAN] NOTE"
    assert pii.redact(spanish.replace(" ", "") + "BIC") == spanish.replace(" ", "") + "BIC"


def test_long_runs_take_no_time():
    for text in ("a" * 2_000_000, "1" * 300_000, "1." * 300_000, "a@" * 300_000, "+1(" * 200_000, "1 " * 300_000):
        pii.spans_of(text)


def test_columns(clashing, empty):
    found = clashing.select(pii.find_spans(F.col("text")).alias("s"), pii.redacted(F.col("text")).alias("r"), "text")
    assert found.where("size(s) = 0 and r <=> text").count() == clashing.count()
    assert empty.select(pii.find_spans(F.col("text"))).count() == 0
    assert pii.redact("mail me@example.com or +1 555 010 9999") == "mail [EMAIL] or [PHONE]"
    assert pii.redact(None) is None
