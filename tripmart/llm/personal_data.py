"""Personal data in text, found by expanding from anchors.

One Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, ``://`` and words that
announce an identifier. A small parser per kind then expands each anchor to the whole item and
validates it. Every parser reads a stretch of text a bounded number of times, so long runs of
digits or letters cost no more than other text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
# Words before an account name, secret or document number.
CUES = ("account", "api_key", "iban", "login", "passport", "passwd", "password", "secret", "ssn", "token", "user", "username")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]++")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"[^\s<>\"'`]*[^\s<>\"'`.,;:!?)\]}]")
ACCOUNT = re.compile(r"(?: ?(?:no\.?|number|id|name|key))?[ \t]?[:=#]?[ \t]?[\"']?([A-Za-z0-9][A-Za-z0-9_.-]*[A-Za-z0-9])", re.I)

Span = tuple[int, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        found.add_word(anchor, anchor if not anchor.isdigit() else "0")
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, form)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _left(text: str, at: int, least: int, allowed: frozenset) -> int:
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def find_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of every item, in order; kinds by their place in ``KINDS``, ends
    exclusive. Items of one kind do not overlap."""
    spans: list[Span] = []
    past = dict.fromkeys(KINDS, 0)
    run_end = 0

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        past[kind] = end
        if valid:
            spans.append((start, KINDS.index(kind), end))

    for last, anchor in _anchors().iter(text):
        if anchor == "0":
            if last < run_end:
                continue
            run_end = DIGITS.match(text, last).end()
            if last >= past["ip"] and (m := IP.match(text, last)):
                add("ip", last, m.end(), all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split(".")))
            if last >= past["card"] and (m := CARD.match(text, last)):
                digits = m[0].replace(" ", "").replace("-", "")
                add("card", last, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "@":
            start = _left(text, last, past["email"], LOCAL_PART)
            if start < last and (m := DOMAIN.match(text, last + 1)):
                add("email", start, m.end())
        elif anchor == "+":
            if last >= past["phone"] and (m := PHONE.match(text, last)):
                add("phone", last, m.end(), 10 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "://":
            start = _left(text, last - 2, past["url"], SCHEME)
            if start < last - 2 and (m := ADDRESS.match(text, last + 1)):
                add("url", start, m.end())
        elif last >= past["account"] and not text[last - len(anchor) : last - len(anchor) + 1].isalnum():
            m = ACCOUNT.match(text, last + 1)
            if m and any(c.isdigit() for c in m[1]):
                add("account", m.start(1), m.end(1))
    return sorted(spans)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id``, ``text``); a null text has none.

    Returns ``doc_id``, the number of emails, ip addresses, cards and phone numbers, the SHA-256
    of their places and ``spans``, the places of all kinds: ``kind:start:end`` in code points."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py() or "") for text in batch.column(1)]
            base = [[s for s in spans if s[1] < len(BASE_KINDS)] for spans in found]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(len(BASE_KINDS))]
            digests = pa.array([hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base], pa.string())
            columns = [batch.column(0), *counts, digests, pa.array(map(_joined, found), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    counted = "".join(f", n_{kind} long" for kind in BASE_KINDS)
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}{counted}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, addresses, card, phone and account numbers in every document."""
    return personal_data(read_table(spark, data_dir, "documents"))
