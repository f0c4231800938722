"""Finding personal data by anchor expansion.

One Aho-Corasick pass finds short anchors: at-signs, URL schemes, plus signs,
digits and words that announce an identifier. Around each anchor a local
parser finds the boundaries of the item and validates it, so the cost follows
the text's length and the few anchors in it, whatever the text is made of.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "secret", "iban", "account")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"://[^\s<>\"'`|]*[^\s<>\"'`|.,;:!?)\]]")
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_+/=.-]{16,})")
IBAN = re.compile(r"[\s:.#=]{0,5}(?:no|number)?[\s:.#=]{0,5}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
# Characters of an international account number, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
ACCOUNT = re.compile(r"[\s:.#=]{0,5}(?:no|nr|number)?[\s:.#=]{0,5}([0-9](?:[ -]?[0-9]){5,17})(?![A-Za-z0-9])")
# Words that announce a secret, an international account number or another account number.
CUES = {"secret": ("token", "secret", "password", "passwd", "api_key", "apikey", "api key", "access_key"),
        "iban": ("iban",), "account": ("account", "acct", "konto", "cuenta", "compte")}


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign, kind in [("@", "email"), ("://", "url"), ("+", "phone"), *((d, "digit") for d in DIGITS)]:
        found.add_word(sign, (kind, len(sign)))
    for kind, words in CUES.items():
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def iban_end(candidate: str) -> int:
    """Where the valid account number ends that the candidate begins with, words behind it left out; 0 if there is none."""
    for end in (len(candidate), *(i for i in range(len(candidate) - 1, 14, -1) if candidate[i] == " ")):
        length = end - candidate.count(" ", 0, end)
        if length >= 15 and length == IBAN_LENGTHS.get(candidate[:2], length) and iban_valid(candidate[:end]):
            return end
    return 0


def find_personal_data(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every item, in order of start, then of KINDS.

    Items of one kind never overlap. A candidate that fails its check is
    dropped as a whole, and the search goes on behind it; behind the word that
    announced it for an international account number, which may have taken in
    the words before the next one.
    """
    spans: list[tuple[int, int, str]] = []
    free = dict.fromkeys(KINDS, 0)  # where the next item of each kind may start

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            spans.append((start, end, kind))

    for last, (kind, length) in anchors().iter(text):
        at = last - length + 1
        if kind == "digit":
            if at and text[at - 1] in DIGITS:
                continue
            if at >= free["ip"] and (m := IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()))
            if at >= free["card"] and (m := CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif kind == "email":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                take("email", start, m.end())
        elif kind == "phone":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= sum(c in DIGITS for c in m[0]) <= 15)
        elif kind == "url":
            start = at
            while start > free["url"] and text[start - 1] in SCHEME:
                start -= 1
            while start < at and not text[start].isalpha():
                start += 1
            if start < at and (m := URL_REST.match(text, at)):
                take("url", start, m.end())
        elif last + 1 >= free[kind]:
            m = {"secret": SECRET, "iban": IBAN, "account": ACCOUNT}[kind].match(text, last + 1)
            if m and kind == "iban":
                if end := iban_end(m[1]):
                    take(kind, m.start(1), m.start(1) + end)
            elif m:
                take(kind, m.start(1), m.end(1), kind != "secret" or any(c in DIGITS for c in m[1]))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (s[0], order[s[2]]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) per row: kind, start and end (exclusive, in code points) of all personal data in the whole text.

    Kinds: email, ip, card, phone, url, secret (after words like "token ="),
    iban and account (after such words). A null or empty text has no spans;
    repeated rows are searched alike, and an empty table gives no rows. The
    time a text takes is in proportion to its length.
    """
    table = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for s, e, k in find_personal_data(t.as_py())]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["id", "spans"])

    kind = table.schema["id"].dataType.simpleString()
    return (table.mapInArrow(find, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>")
            .withColumnRenamed("id", id_col))
