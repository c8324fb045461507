"""Personal data in texts, also where it is disguised.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers.
People also write them as "jane at example dot com", with letters of other
alphabets or with digits spelled out. Small transducers undo such disguises.
They record where each character of the result came from, so that identifiers
found there are reported at their place in the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm.words import in_blocks

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: later starts fail or succeed with it.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters and digits of other alphabets that look like ASCII ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "о": "o", "р": "p", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P",
    "С": "C", "Т": "T", "Х": "X", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N",
    "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X", "І": "I", "Ј": "J", "Ѕ": "S", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "‐": "-", "‑": "-", "–": "-",
}
# How Unicode marks characters that are another one in a different style or width.
_STYLED = ("<font>", "<wide>", "<narrow>", "<small>", "<noBreak>")
# Soft hyphens, zero-width characters and byte order marks.
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")
# Dashes that end a phrase belong to no address beside them.
_DASHES = "‐‑–"

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
}

# What follows is written for lower case.
_LABEL = r"[a-z0-9-]+"
_AT = r"(?:\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?|\s(?:at|@)\s|@)"
_SPELLED_DOT = r"(?:\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\sdot\s)"
_DOT = rf"(?:{_SPELLED_DOT}|\.)"
# An address with its signs spelled out is found from its "at", as plain ones are: first what follows, then what
# leads there, read backwards.
_SPELLED_DOMAIN = re.compile(rf"(?P<at>{_AT}){_LABEL}(?:{_DOT}(?P<top>{_LABEL}))+")
_LOCAL_BACKWARDS = re.compile(
    r"[a-z0-9._%+-]+(?:(?:\s?[\])}>]\s?(?:tod|\.)\s?[\[({<]\s?|\stod\s)[a-z0-9._%+-]+)*"
)
_SIGN = re.compile(rf"({_AT})|({_DOT})")
# With "at" as a word; the other addresses have an "@".
_AFTER_AT = re.compile(rf"at\s?[\s\])}}>]\s?{_LABEL}{_DOT}{_LABEL}")
# Before "at example.com" these words tell of a place, not of a mailbox.
_BEFORE_PLACES = frozenset(
    "a all am and are arrive arrived available be been being book buy by check contacted directly download found free get "
    "had has have he her here him hosted i in is it join later learn listed live lived located look looked looking me meet "
    "met more now on one online only or order out page published read register released see seen she shop sign site so sold "
    "start started stay stayed stop store stuff that them there they this today up us visit was we website were work worked "
    "working you".split()
)

TEENS = {
    "ten": "10", "eleven": "11", "twelve": "12", "thirteen": "13", "fourteen": "14", "fifteen": "15", "sixteen": "16",
    "seventeen": "17", "eighteen": "18", "nineteen": "19",
}
TENS = {
    "twenty": "2", "thirty": "3", "forty": "4", "fifty": "5", "sixty": "6", "seventy": "7", "eighty": "8", "ninety": "9",
}
REPEATS = {"double": 2, "triple": 3}

_ABOVE_ZERO = f"(?:{'|'.join(word for word in DIGIT_WORDS if word != 'zero')})(?![a-z])"
# "five", "fifteen", "fifty", "fifty five" or "double five". Each choice starts with a letter of its own, for a fast search.
_DIGIT_WORD = "(?:" + "|".join(
    [rf"{tens}(?:[\s-]{_ABOVE_ZERO})?" for tens in TENS]
    + [*TEENS, *DIGIT_WORDS]
    + [rf"{repeat}\s(?:zero|[0-9]|{_ABOVE_ZERO})" for repeat in REPEATS]
) + ")"
_DIGIT = rf"(?:{_DIGIT_WORD}|[0-9])"
_BETWEEN = rf"(?:{_SPELLED_DOT}|[\s.()-]{{0,2}})"
# "... 1234567. One of them": a single word after a full stop starts a sentence.
_SENTENCE = rf"\.\s{_DIGIT_WORD}(?!{_BETWEEN}{_DIGIT})"
# Digits, some of them as words, with separators or spelled dots between them. Starts and ends with whole words and numbers.
_SPELLED_NUMBER = re.compile(
    rf"(?:\+|(?<![a-z])plus\s|(?<![a-z])(?={_DIGIT_WORD})|(?<![0-9])(?=[0-9])){_DIGIT}(?:(?!{_SENTENCE}){_BETWEEN}{_DIGIT}){{3,}}"
    r"(?:(?<=[0-9])(?![0-9])|(?<=[a-z])(?![a-z]))"
)
# Digit words in a row are one number; a word beside digits may be another.
_NUMBER_PART = re.compile(
    rf"(?P<plus>plus\s)|(?P<dot>{_SPELLED_DOT})|(?P<digit>{_DIGIT_WORD})|(?P<joint>(?<=[a-z])\s(?={_DIGIT_WORD}))"
    r"|(?P<gap>(?<=[a-z])\s(?=[0-9]))"
)
_SIGNS = {"plus": "+", "dot": ".", "joint": "", "gap": " "}
# Each number with a disguise holds one of these. Patterns that start with few characters are searched fast.
_MAY_BE_SPELLED_NUMBER = (
    re.compile(rf"{_DIGIT_WORD}{_BETWEEN}{_DIGIT}"),
    re.compile(rf"[0-9](?:{_BETWEEN}{_DIGIT_WORD}|{_SPELLED_DOT}[0-9])"),
    re.compile(rf"plus\s{_DIGIT}"),
)


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind and then position: kind, start and end (exclusive).

    Per kind the leftmost matches that do not overlap, less those whose numbers are not valid.
    """
    spans = [("email", *span) for span in _emails(text)]
    if "." in text:
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m[0])]
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and these together with disguised ones, by kind and then position.

    A disguised identifier counts unless another one covers it whole. What is plain of it may count too.
    """
    plain = plain_spans(text)
    disguised = set()
    for changed, origins in _undisguised(text):
        for kind, start, end in plain_spans(changed):
            begin, stop = origins(start), origins(end - 1, last=True)
            stop -= len(text[begin:stop]) - len(text[begin:stop].rstrip(_DASHES))
            begin += len(text[begin:stop]) - len(text[begin:stop].lstrip(_DASHES))
            disguised.add((kind, begin, stop))
    found, covered = list(plain), 0
    # Longer ones first where several start together, and plain ones before their equals.
    for start, end, hidden, kind in sorted(
        [(a, -b, 0, kind) for kind, a, b in plain] + [(a, -b, 1, kind) for kind, a, b in disguised]
    ):
        if hidden and -end > covered:
            found.append((kind, start, -end))
        covered = max(covered, -end)
    return plain, sorted(found, key=lambda span: (KINDS.index(span[0]), span[1:]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Identifiers in every text.

    Returns per input row ``id_col``, ``plain`` and ``spans``: arrays of
    ``kind``, ``start`` and ``end`` in code points, without and with disguised
    identifiers. Null and empty texts have none.
    """
    places = [T.StructField(c, T.IntegerType()) for c in ("start", "end")]
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), *places]))
    schema = T.StructType(
        [docs.select(id_col).schema[0], T.StructField("plain", spans), T.StructField("spans", spans)]
    )
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, text_col):
            found = [all_spans(text or "") for text in batch.column(text_col).to_pylist()]
            columns = ([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f[k]] for f in found] for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), *(pa.array(c, arrow) for c in columns)], names=[id_col, "plain", "spans"]
            )

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their "@" so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
            done = match.end()
        else:
            done = at + 1
        at = text.find("@", done)


_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def _is_card(number: str) -> bool:
    """16 to 19 digits whose Luhn sum ends in zero."""
    digits = [int(c) for c in number if c not in " -"]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _undisguised(text: str):
    """Passages as they read without disguise, each with a map from its places back to the text's."""
    if not text.isascii() and _INVISIBLE.search(text):
        visible, source = _rewrite(text, 0, len(text), _INVISIBLE, lambda _: "")
        yield visible, source
        for changed, origin in _undisguised(visible):
            yield changed, _through(origin, source)
        return
    plain = text
    if not text.isascii():
        folded = {ord(c): _ascii_twin(c) for c in set(text) if not c.isascii() and _ascii_twin(c) != c}
        if folded:
            plain = text.translate(folded)
            yield plain, _shifted([0], [0], len(text))
    # The one letter whose lower case is longer would shift the places.
    cased, plain = plain, plain.replace("İ", "i").lower()
    if "@" in plain or _AFTER_AT.search(plain):
        for start, end in _spelled_addresses(plain, cased):
            yield _rewrite(plain, start, end, _SIGN, lambda sign: "@" if sign[1] else ".")
    if any(part.search(plain) for part in _MAY_BE_SPELLED_NUMBER):
        for match in _SPELLED_NUMBER.finditer(plain):
            yield _rewrite(plain, *match.span(), _NUMBER_PART, _number_part)


@cache
def _ascii_twin(char: str) -> str:
    """The ASCII character that ``char`` looks like or is a style of; digits of all scripts count. Else ``char``."""
    digit = unicodedata.decimal(char, None)
    if digit is not None:
        return str(digit)
    style, _, code = unicodedata.decomposition(char).partition(" ")
    if style in _STYLED and " " not in code:
        char = chr(int(code, 16))
    return LOOKALIKES.get(char, char)


def _spelled_addresses(text: str, cased: str) -> Iterator[tuple[int, int]]:
    """Passages of the lower-case ``text`` that may read as an address once their signs are written out."""
    done = 0
    for match in _SPELLED_DOMAIN.finditer(text):
        local = _LOCAL_BACKWARDS.match(text[done : match.start()][::-1])
        if local and (match["at"].strip() != "at" or _is_mailbox(local[0][::-1], match, cased)):
            yield match.start() - local.end(), match.end()
        done = match.end()


def _is_mailbox(local: str, domain: re.Match, cased: str) -> bool:
    """Whether a bare "at" stands for the sign: "jane at example.com", but not "look at example.com"."""
    top = domain.start("top")
    # "at 10.0.0.1" and "at 5.30" name a host or an hour.
    if not domain["top"].isalpha():
        return False
    if cased[top - 1] != ".":
        return True
    # "at home.Then" lacks a space between sentences.
    sentence = cased[top : domain.end("top")].istitle() and cased[domain.end("at")].islower()
    return len(domain["top"]) > 1 and not sentence and local not in _BEFORE_PLACES and "www." not in domain[0]


def _number_part(part: re.Match) -> str:
    return _digits(part[0]) if part["digit"] else _SIGNS[part.lastgroup]


def _digits(words: str) -> str:
    """The digits that a match of ``_DIGIT_WORD`` stands for."""
    first, *following = re.split(r"[\s-]", words)
    second = DIGIT_WORDS.get(following[0], following[0]) if following else "0"
    if first in REPEATS:
        return second * REPEATS[first]
    return TENS[first] + second if first in TENS else TEENS.get(first) or DIGIT_WORDS[first]


def _rewrite(whole: str, base: int, end: int, parts: re.Pattern, replacement):
    """Replace ``parts`` of the passage from ``base`` to ``end`` and note where each piece came from."""
    text = whole[base:end]
    pieces, places, sources, at = [], [0], [base], 0
    length = 0
    for part in parts.finditer(text):
        for piece, source in ((text[at : part.start()], base + at), (replacement(part), base + part.start())):
            places.append(length)
            sources.append(source)
            pieces.append(piece)
            length += len(piece)
        at = part.end()
        places.append(length)
        sources.append(base + at)
    pieces.append(text[at:])
    return "".join(pieces), _shifted(places, sources, end)


def _shifted(places: list[int], sources: list[int], end: int):
    """Map a place in the new text to the source; ``last`` gives the end of that character's source."""

    def origin(place: int, last: bool = False) -> int:
        k = bisect_right(places, place) - 1
        if not last:
            return sources[k] + place - places[k]
        # What was left out after the character is no part of it.
        following = bisect_left(places, place + 1)
        if following < len(places) and places[following] == place + 1:
            return sources[following]
        return min(sources[k] + place + 1 - places[k], end)

    return origin


def _through(later, earlier):
    """Map places back through two changes of a text, of which ``later`` was made last."""

    def origin(place: int, last: bool = False) -> int:
        return earlier(later(place, last=True) - 1, last=True) if last else earlier(later(place))

    return origin
