"""Pseudonyms keep format, validity and links, and leave other numbers alone."""

import datetime
import re

import pytest

from ledgerlens.llm.pseudonyms import _luhn, permute, pseudonymise, pseudonymise_documents

from tests.llm.rows import documents, odd_texts

KEY = b"key of the tests"
# personal data, invented for the test; numbers in the published example formats
PRIVATE = ["ada.lo99@mail.example.com", "4111 1111 1111 1111", "5500005555555559", "GB82 WEST 1234 5698 7654 32", "192.0.2.44",
           "+1 (555) 010-4477", "(555) 010-4477", "078-05-1120", "1987-02-28", "28.02.1987", "02/28/1987",
           "2001:db8::8a2e:370:7334", "fe80::1"]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation(size):
    assert sorted(permute(v, size, KEY, "p") for v in range(size)) == list(range(size))


@pytest.mark.parametrize("value", PRIVATE)
def test_format_and_links(value):
    text, places = pseudonymise(f"é {value}, and again {value}.", KEY)
    (_, a, b), (_, c, d) = places
    new = text[a:b]
    assert len(places) == 2 and new == text[c:d] != value and text == f"é {new}, and again {new}."
    form = lambda text: re.sub(r"[a-z]", "a", re.sub(r"[0-9a-f]" if "::" in text else r"\d", "9", text)).lower()
    assert form(new) == form(value) or value[:2] == "GB"
    assert pseudonymise(new, KEY)[1]  # still passes the check of its kind
    assert pseudonymise(value, b"another key")[0] != new


# invented for the test: numbers in the published example formats beside other short groups
@pytest.mark.parametrize("before, value, after", [
    ("", "4111 1111 1111 1111", " 12/27"), ("", "4111 1111 1111 1111", " 123"), ("", "4111-1111-1111-1111", "-2027"),
    ("12 ", "4111 1111 1111 1111", ""), ("12/27 ", "4111 1111 1111 1111", " 123"), ("12-", "4111 1111 1111 1111", ""),
    ("", "3782 822463 10005", " 1234"), ("", "5500005555555559", " 12 27"), ("2027 ", "4111 1111 1111 1111", " 2027 123"),
    ("", "BE68 5390 0754 7034", " BIC"), ("AB13 ", "BE68 5390 0754 7034", " BANK BIC"), ("", "BE68539007547034", " GEBABEBB"),
    ("12 ", "555-010-4477", " 99"), ("", "555-010-4477", " 123456"),
])
def test_neighbours_hide_no_number(before, value, after):
    text, ((_, start, end),) = pseudonymise(before + value + after, KEY)
    assert text == before + pseudonymise(value, KEY)[0] + after and text[start:end] != value and start == len(before)


def test_a_card_after_a_telephone_number():
    phone, card = PRIVATE[5], PRIVATE[1]
    assert pseudonymise(f"{phone} {card}", KEY)[0] == f"{pseudonymise(phone, KEY)[0]} {pseudonymise(card, KEY)[0]}"


def test_spellings_of_one_number_stay_linked():
    spaced, plain = pseudonymise("+44 20 7946 0958", KEY)[0], pseudonymise("+442079460958", KEY)[0]
    assert spaced.replace(" ", "") == plain != "+442079460958" and plain[:3] == "+44"


def test_dates_before_a_time_and_hosts_of_addresses():
    assert pseudonymise("1987-02-28T00:00Z", KEY)[0] == pseudonymise("1987-02-28", KEY)[0] + "T00:00Z"
    hosts = {pseudonymise(f"{name}@ada-lovelace.example", KEY)[0].partition("@")[2] for name in ("a", "post")}
    assert len(hosts) == 1 and hosts != {"ada-lovelace.example"} and hosts.pop().endswith(".example")


def test_validity():
    card = re.sub(r"\D", "", pseudonymise("4111 1111 1111 1111", KEY)[0])
    assert _luhn(card) % 10 == 0 and card[0] == "4"
    day = pseudonymise("1987-02-28", KEY)[0]
    assert datetime.date.fromisoformat(day) and pseudonymise("28.02.1987", KEY)[0] == ".".join(reversed(day.split("-")))
    iban = pseudonymise("GB82 WEST 1234 5698 7654 32", KEY)[0].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


@pytest.mark.parametrize("text", ["4111 1111 1111 1112", "1987-02-30", "300.1.2.3", "000-12-3456", "room 12", "v1.2.3.4.5", "a@b", "12345678", "12:30:45", "00:1b:44:11:3a:b7", "std::dec", "x" * 100_000])
def test_other_texts_stay(text):
    assert pseudonymise(text, KEY) == (text, [])


def test_documents(spark):
    texts = [*odd_texts(), " ".join(PRIVATE)]
    docs = documents(spark, texts).withColumnRenamed("rank", "replaced")
    rows = {r.doc_id: r for r in pseudonymise_documents(docs, KEY).collect()}
    assert {k: r.text for k, r in rows.items() if k < len(texts) - 1} == dict(enumerate(texts[:-1]))
    assert len(rows[len(texts) - 1].replaced) == len(PRIVATE) and rows[0].source == "a" and rows[0].replaced == []
    assert pseudonymise_documents(docs.limit(0), KEY).count() == 0
