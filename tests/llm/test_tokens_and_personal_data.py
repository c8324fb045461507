"""All names, addresses and numbers in these texts are made up for the tests."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, documents, table
from tripmart.llm import token_counts
from tripmart.llm.personal_data import _NUMBER_PART, _number_part, all_spans, find_personal_data, plain_spans
from tripmart.llm.token_counts import count_section_tokens, load_encoding


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_section_tokens_follow_the_encoding_of_the_whole_text(spark, ranks):
    texts = [*ODD_TEXTS, "one\n\n\n  two three\n", "é𝒳\nñandú <|endoftext|>\r\nend", "\n\n", *(t for _, t in documents(9, 30))]
    rows = [(i, t) for i, t in enumerate(texts)]
    encoding, _ = load_encoding(ranks)
    got = {(r.doc_id, r.section): (r.n_bytes, r.n_tokens) for r in count_section_tokens(table(spark, rows), ranks).collect()}
    expected = {}
    for i, text in rows:
        lines = re.findall(rb"[^\n]*\n|[^\n]+\Z", (text or "").encode()) or [b""]
        borders = [sum(map(len, lines[:k])) for k in range(len(lines) + 1)]
        counts, at = [0] * len(lines), 0
        for token in encoding.encode_ordinary(text or ""):
            counts[max(k for k in range(len(lines)) if borders[k] <= at)] += 1
            at += len(encoding.decode_single_token_bytes(token))
        expected |= {(i, k): (len(line), n) for k, (line, n) in enumerate(zip(lines, counts))}
    assert got == expected
    assert count_section_tokens(table(spark, []), ranks).count() == 0


def test_long_texts_are_encoded_in_pieces_without_changing_tokens(ranks, monkeypatch):
    text = "naïve words, 12 34 and\n\n  more of them's " * 50
    whole = token_counts.token_starts(text, *load_encoding(ranks)).tolist()
    monkeypatch.setattr(token_counts, "PIECE", 7)
    assert token_counts.token_starts(text, *load_encoding(ranks)).tolist() == whole


def _plain(text):
    """The same identifiers by the patterns as they stand."""
    def luhn(number):
        digits = [int(c) for c in re.sub("[ -]", "", number)]
        total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
    )
    return [(kind, *m.span()) for kind, pattern, valid in rules for m in re.finditer(pattern, text) if valid(m[0])]


PLAIN = [
    "a.b+c@x-y.example.org, @x.y a@@b.c d@e f@g.h@i.j k@l.m.n-",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.0004 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 0000 0000 0000 0000 0000",
    "+1 (555) 010-0199 +44 20 7946 0958. +1 +12345678901234567 ++4930123456) x",
    "7" * 3000 + "@" + "a" * 3000 + "." * 9,
]


@pytest.mark.parametrize("text", PLAIN + [t or "" for t in ODD_TEXTS])
def test_plain_identifiers_equal_the_patterns(text):
    assert plain_spans(text) == _plain(text)


@pytest.mark.parametrize(
    ("text", "kind", "source"),
    [
        ("Write to jane at example dot com today", "email", "jane at example dot com"),
        ("é jane.doe [at] mail (dot) example [dot] org.", "email", "jane.doe [at] mail (dot) example [dot] org"),
        ("mail jаne@exаmple.com now", "email", "jаne@exаmple.com"),
        ("call plus four nine three zero one two three four five six ok", "phone", "plus four nine three zero one two three four five six"),
        ("card four one one one 1111 1111 one one one one.", "card", "four one one one 1111 1111 one one one one"),
        ("host １.２.３.４ up", "ip", "１.２.３.４"),
        ("host 192[.]168[.]1[.]7 is up", "ip", "192[.]168[.]1[.]7"),
        ("host 192 dot 168 dot 1 dot 7 is up", "ip", "192 dot 168 dot 1 dot 7"),
        ("server one 192.168 (dot) 1[.]7, up", "ip", "192.168 (dot) 1[.]7"),
        ("host one nine two dot one six eight dot one dot seven 9", "ip", "one nine two dot one six eight dot one dot seven"),
        ("call +49 dot 30 dot 1234567 now", "phone", "+49 dot 30 dot 1234567"),
        ("mail jane @ example.com now", "email", "jane @ example.com"),
        ("mail jane at example.com now", "email", "jane at example.com"),
        ("card 4111 1111 1111 111 one.", "card", "4111 1111 1111 111 one"),
        ("call plus 49 30 1234567 now", "phone", "plus 49 30 1234567"),
        ("mail 𝐣𝐚𝐧𝐞@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦 now", "email", "𝐣𝐚𝐧𝐞@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦"),
        ("mail ΤΟΜ@ΕΧ.ΙΟ now", "email", "ΤΟΜ@ΕΧ.ΙΟ"),
        ("call +٤٩ ٣٠ ١٢٣٤٥٦٧ now", "phone", "+٤٩ ٣٠ ١٢٣٤٥٦٧"),
        ("host १०.२.३.४ up", "ip", "१०.२.३.४"),
        ("mail jane@\u200bexam\u200bple.com\u200b now", "email", "jane@\u200bexam\u200bple.com"),
        ("é\u200b jane at exam\u200bple dot com\u200b now", "email", "jane at exam\u200bple dot com"),
        ("call plus forty nine thirty twelve thirty-four fifty six now", "phone", "plus forty nine thirty twelve thirty-four fifty six"),
        ("call plus four nine three zero double five triple 1 seven now", "phone", "plus four nine three zero double five triple 1 seven"),
    ],
)
def test_disguised_identifiers_are_found_at_their_place(text, kind, source):
    plain, spans = all_spans(text)
    assert [(k, text[a:b]) for k, a, b in set(spans) - set(plain)] == [(kind, source)]


@pytest.mark.parametrize(
    ("text", "kind", "source", "fragments"),
    [
        ("mail jаne@example.com now", "email", "jаne@example.com", ["ne@example.com"]),
        ("mail jane dot doe@example.com now", "email", "jane dot doe@example.com", ["doe@example.com"]),
        ("mail jane[.]m (dot) doe@example.com.", "email", "jane[.]m (dot) doe@example.com", ["doe@example.com"]),
        ("mail jаne@mail.example dot com", "email", "jаne@mail.example dot com", ["ne@mail.example"]),
        ("call +49 30 12345 six seven.", "phone", "+49 30 12345 six seven", ["+49 30 12345"]),
    ],
)
def test_identifiers_disguised_in_part_are_found_whole(text, kind, source, fragments):
    plain, spans = all_spans(text)
    assert [text[a:b] for _, a, b in plain] == fragments and set(plain) < set(spans)
    assert [(k, text[a:b]) for k, a, b in set(spans) - set(plain)] == [(kind, source)]


def test_words_and_dashes_beside_a_plain_identifier_do_not_disguise_it():
    for text in ("–jane@example.com– was here", "The dot on the map: log in at 10.0.0.1 now", "+49 30 1234567. One of us"):
        plain, spans = all_spans(text)
        assert len(plain) == 1 and spans == plain


def test_ordinary_text_has_no_identifiers():
    assert all_spans("id a12344111111111111111 one two, 300 dot 1 dot 2 dot 3") == ([], [])
    for text in ("We met at noon. The dot on the map, at home.", "one two three, and four at five", "look at this dot", "Привет, мир", "Look at example.com", "Party at home.Then at 5.30"):
        assert all_spans(text) == ([], [])


def test_number_words_read_as_their_digits():
    words = "zero nine ten nineteen twenty ninety forty-nine double five triple 1 sixty six seventeen"
    found = _NUMBER_PART.finditer(words)
    digits = "".join(_number_part(part) for part in found)
    assert digits == "0 9 10 19 20 90 49 55 111 66 17".replace(" ", "")


def test_characters_around_an_identifier_stay_outside():
    for text in ("\u200bjane@example.com\u200b", "jane@example.com\ufeff, 5 m² of x¹", "10.2.3.4² is up"):
        plain, spans = all_spans(text)
        assert len(plain) == 1 and spans == plain


def test_every_row_has_a_result(spark):
    rows = [*enumerate([*PLAIN, *ODD_TEXTS]), (None, PLAIN[0]), (1, PLAIN[1])]
    got = find_personal_data(table(spark, rows)).collect()
    assert sorted((str(r.doc_id), len(r.plain)) for r in got) == sorted((str(i), len(_plain(t or ""))) for i, t in rows)
    assert find_personal_data(table(spark, rows).where(F.lit(False))).count() == 0
