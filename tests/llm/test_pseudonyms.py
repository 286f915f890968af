"""All personal values here are made up for the tests."""
import random
import re
from datetime import date

from bookroute.llm.pseudonyms import pseudonymise


def luhn_ok(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def card(rng):
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(body + c for c in "0123456789" if luhn_ok(body + c))


def texts_of(df):
    return [r.text for r in df.orderBy("doc_id").collect()]


def test_each_kind_keeps_its_format(docs_of):
    values = {
        "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}", "378282246310005": r"3\d{14}",
        "123-45-6789": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", "+1 (212) 555-0100": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "212-555-0100": r"\d{3}-\d{3}-\d{4}", "192.0.2.17": r"\d+(\.\d+){3}", "1984-02-29": r"19\d\d-\d\d-\d\d",
        "31.12.2024": r"\d\d\.\d\d\.20\d\d", "02/28/1990": r"\d\d/\d\d/19\d\d", "Jane.Doe@example.com": r"u[0-9a-f]{16}@example\.com",
        "2223 0031 2200 3222": r"2(22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720) \d{4} \d{4} \d{4}", "212 555 0100": r"\d{3} \d{3} \d{4}",
        "2024-05-01T10:30": r"20\d\d-\d\d-\d\dT10:30", "2024-5-1": r"20\d\d-\d\d?-\d\d?", "3/7/1999": r"\d\d?/\d\d?/19\d\d",
    }
    docs = docs_of([f"é {v}, end {v}." for v in values])
    rows = pseudonymise(docs, "k1").orderBy("doc_id").collect()
    for row, (value, form) in zip(rows, values.items()):
        first, second = re.fullmatch(r"é (.*), end (.*)\.", row.text).groups()
        assert first == second != value and re.fullmatch(form, first), (value, first)
        assert row.n_pseudonyms == 2 and row.source == "web"
        if value[0] in "432" and len(re.sub(r"\D", "", value)) > 13:
            assert luhn_ok(first)
    assert texts_of(pseudonymise(docs, "k2")) != [r.text for r in rows]


def test_mapping_is_a_permutation(docs_of):
    rng = random.Random(4)
    days = [date.fromordinal(date(2000, 1, 1).toordinal() + i).isoformat() for i in range(0, 36525, 9)]
    cards = sorted({card(rng) for _ in range(500)})
    got = texts_of(pseudonymise(docs_of([" ".join(days), " ".join(cards)]), "k"))
    assert len(set(got[0].split())) == len(days) and all(date.fromisoformat(d).year // 100 == 20 for d in got[0].split())
    assert len(set(got[1].split())) == len(cards) and all(map(luhn_ok, got[1].split()))


def test_other_text_stays(docs_of):
    texts = [None, "", "no values", "4111111111111112 000-12-3456 1.2.3.4.5 300.1.1.1 2023-02-30", "v4111111111111111x",
             "12345678901234567890123", "a@b @ 12-34", "1" * 5000, "$1 \\1 (5)"]
    rows = pseudonymise(docs_of(texts), "k").orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts and not any(r.n_pseudonyms for r in rows)
    assert pseudonymise(docs_of([]), "k").collect() == []


def test_very_long_texts_of_each_form(docs_of):
    """A megabyte each of what the patterns nearly or really match."""
    units = [".c", "a.", "a@", "1 ", "1.", "12-", "+1 22 ", "4111 1111 1111 1111, ", "1984-02-29 ", "a@b.example ", "192.0.2.17 "]
    texts = ["write to a@b" + u * (1_000_000 // len(u)) for u in units]
    rows = pseudonymise(docs_of(texts), "k").orderBy("doc_id").collect()
    assert [r.n_pseudonyms for r in rows[:1]] == [1] and all(r.n_pseudonyms > 40_000 for r in rows[-4:])
    assert all(len(r.text) >= 900_000 for r in rows)
