"""Personal data and secrets in texts, found from anchors.

One Aho-Corasick pass over a text finds the places where something may be: an
at-sign, a scheme, the plus of a phone number, digits, or a cue such as "iban" or
"password". A small parser for each kind then expands the anchor to the left and
right, fixes the boundaries and validates the value.

Kinds: email, ip, card (Luhn), phone, and from schemes and cues: login (a web
address that carries a user and password), iban (its check digits hold) and secret
(the value given to a password, token or key).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm import corpus

SECRET_CUES = ("password", "passwd", "passphrase", "secret", "token", "api_key", "apikey", "api-key", "access_key")
_SPANS = "array<struct<kind: string, start: long, end: long>>"
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:[ .-]?[0-9]+)*")
_ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_TAIL = re.compile(r"[0-9][ ().0-9-]+")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/\"'<>]+")
_VALUE = re.compile(r"[\"']?\s{0,3}(?:[:=]|is\b)\s{0,3}[\"']?([A-Za-z0-9_+/.~-]{8,})")
_ACCESS_KEY = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])")
_IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    twice = (2 * int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0") or "0"
    return len(value) < 4 and int(value) <= 255


def _email(text: str, at: int, free: int) -> Iterator[tuple[str, int, int, bool]]:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    host = _HOST.match(text, at + 1)
    if start < at and host:
        yield "email", start, host.end(), True


def _phone(text: str, at: int, free: int) -> Iterator[tuple[str, int, int, bool]]:
    tail = _PHONE_TAIL.match(text, at + 1)
    if tail:
        end = tail.end()
        while text[end - 1] not in _DIGITS:
            end -= 1
        if end > at + 3:
            yield "phone", at, end, 9 <= sum(c in _DIGITS for c in text[at:end]) <= 15


def _numbers(text: str, at: int, free: int) -> Iterator[tuple[str, int, int, bool]]:
    """Everything in a run of digits that single spaces, hyphens or dots join."""
    end = _NUMBERS.match(text, at).end()
    if end - at < 7:
        return
    for m in _ADDRESS.finditer(text, at, end):
        yield "ip", *m.span(), all(_is_byte(part) for part in m[0].split("."))
    for m in _DIGIT_RUN.finditer(text, at, end):
        digits = re.sub("[ -]", "", m[0])
        yield "card", *m.span(), 13 <= len(digits) <= 19 and luhn(digits)


def _login(text: str, at: int, free: int) -> Iterator[tuple[str, int, int, bool]]:
    rest = _LOGIN.match(text, at + 3)
    if rest:
        start = at
        while start > free and text[start - 1].isalnum():
            start -= 1
        yield "login", start, rest.end(), True


def _secret(text: str, at: int, free: int) -> Iterator[tuple[str, int, int, bool]]:
    value = _VALUE.match(text, at)
    if value:
        yield "secret", *value.span(1), any(c in _DIGITS for c in value[1])


def _access_key(text: str, at: int, free: int) -> Iterator[tuple[str, int, int, bool]]:
    value = _ACCESS_KEY.match(text, at)
    if value and not text[max(at - 1, 0):at].isalnum():
        yield "secret", *value.span(), True


def _iban(text: str, at: int, free: int) -> Iterator[tuple[str, int, int, bool]]:
    value = _IBAN.match(text, at)
    if value:
        code = value[1].replace(" ", "")
        number = int("".join(str(int(c, 36)) for c in code[4:] + code[:4]))
        yield "iban", *value.span(1), 15 <= len(code) <= 34 and number % 97 == 1


Parser = Callable[[str, int, int], Iterator[tuple[str, int, int, bool]]]


@cache
def _anchors() -> ahocorasick.Automaton:
    """Each anchor with its parser, and how far from the anchor's last character the parser starts."""
    automaton = ahocorasick.Automaton()
    anchors: dict[str, tuple[Parser, int]] = {"@": (_email, 0), "+": (_phone, 0), "://": (_login, -2)}
    anchors |= {digit: (_numbers, 0) for digit in _DIGITS}
    anchors |= {form: (_secret, 1) for cue in SECRET_CUES for form in (cue, cue.upper(), cue.capitalize())}
    anchors |= {"AKIA": (_access_key, -3), "ASIA": (_access_key, -3)}
    anchors |= {form: (_iban, 1) for form in ("IBAN", "iban", "Iban")}
    for text, parser in anchors.items():
        automaton.add_word(text, parser)
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every find, in code points, the end exclusive; ordered by start within a kind.

    Finds of one kind do not overlap: after one, also one that fails validation, the
    search goes on behind it.
    """
    behind: dict[Parser, int] = {}
    found = []
    for last, (parser, shift) in _anchors().iter(text):
        at = last + shift
        if at < behind.get(parser, 0):
            continue
        for kind, start, end, valid in parser(text, at, behind.get(parser, 0)):
            behind[parser] = end
            if valid:
                found.append((kind, start, end))
        if parser is _numbers:
            behind[parser] = _NUMBERS.match(text, at).end()
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(text.as_py() or "")]
                 for text in batch.column("text")]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every document: an array of (kind, start, end) in code points.

    Null and empty texts have no spans; repeated rows and null ids are kept as they are.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scan, f"doc_id long, spans {_SPANS}")


def _listed(spans: Column) -> Column:
    """kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span.kind == kind)


BASE_KINDS = ("email", "ip", "card", "phone")
OTHER_KINDS = ("login", "iban", "secret")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document of the corpus."""
    found = find_personal_data(corpus.read_table(spark, tables_dir, "documents"))
    of = {kind: _of_kind(kind) for kind in (*BASE_KINDS, *OTHER_KINDS)}
    return found.select(
        "doc_id", *[F.size(of[k]).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(F.concat(*[of[k] for k in BASE_KINDS])), 256).alias("base_sha256"),
        _listed(F.concat(*of.values())).alias("spans"))
