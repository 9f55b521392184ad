"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust.

Every proposed span gets a confidence.  Emails, network addresses, payment
cards (Luhn) and phone numbers are reported whenever their pattern and check
hold.  Bank accounts (remainder 1 modulo 97) and national id numbers are
reported when confidence, raised by words nearby such as "iban" or "ssn",
reaches ``MIN_SCORE``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from salesstar.llm.spans import Span, find_in_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")
MIN_SCORE = 0.5
NEARBY = 48

# Possessive repeats and the look-behinds keep every search linear in the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Characters of an account number in each country.
_ACCOUNT_SIZE = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_NATIONAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_DIGIT = re.compile("[0-9]")

# Confidence without context, and the words nearby that raise it.
_CONTEXT = {
    "email": (0.9, re.compile(r"mail|contact|kontakt|correo|courriel", re.I)),
    "ip": (0.6, re.compile(r"\bip\b|host|server|address|login", re.I)),
    "card": (0.8, re.compile(r"card|visa|credit|karte|tarjeta|carte", re.I)),
    "phone": (0.7, re.compile(r"phone|call|tel|mobile|fax", re.I)),
    "iban": (0.7, re.compile(r"iban|account|bank|konto|cuenta|compte", re.I)),
    "national_id": (0.3, re.compile(r"\bssn\b|social security|national id|tax id", re.I)),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str):
    floor = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
        floor = m.end() if start < m.start() else floor


def _accounts(text: str):
    """Account numbers; capitals that follow one may look like its next groups, so it is also tried at its country's length."""
    at = 0
    while m := _IBAN.search(text, at):
        places = [i for i in range(*m.span()) if text[i] != " "]
        size = _ACCOUNT_SIZE.get(m[0][:2], len(places))
        at = m.start() + 4
        for n in (size, len(places)):
            end = places[n - 1] + 1 if n <= len(places) else 0
            if end and not text[end : end + 1].isalnum() and mod97(text[m.start() : end].replace(" ", "")):
                yield m.start(), end
                at = end
                break


def _proposed(text: str):
    """(kind, start, end) of every match that passes its check, kind by kind, in text order."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _NATIONAL.finditer(text):
        yield "national_id", *m.span()


def find_personal_data(text: str) -> list[Span]:
    """Spans of one text, by kind in the order of ``KINDS`` and then by start."""
    found = []
    for kind, start, end in _proposed(text):
        score, words = _CONTEXT[kind]
        if words.search(text, max(0, start - NEARBY), start) or words.search(text, end, end + NEARBY):
            score = min(1.0, score + 0.3)
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append((kind, start, end, score))
    return found


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and its spans of personal data (kind, start, end, score) for every row.

    A null or empty text has no spans.  Repeated rows give repeated results,
    a null id stays null, an empty table gives an empty result.
    """
    return find_in_texts(docs, find_personal_data, id_col, text_col)
