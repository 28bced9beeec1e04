import re

from headway.llm import personal

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    """Confirmed matches of the simple patterns, by start and kind."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", EMAIL, lambda s: True),
        ("ip", IP, lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", CARD, lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", PHONE, lambda s: 9 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
    return ",".join(s for _, _, s in sorted(found))


# All made up for the test.
TEXTS = [
    None,
    "",
    "nothing to see",
    "😀 write to ann.lee+x@mail.example.com. or bob@b.c_d@e.f now a@b a@@b.c .@-.-",
    "hosts 10.0.0.1, 256.1.1.1, 1.2.3.4.5.6.7.8.9 and 000001.02.3.255 10.0.0.",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 5--4111111111111111 5- 4111111111111111 1",
    "call +1 (269) 555-3296 4524132264652876 or +49 30 1234567. +1 +12 +1(2)3456789)",
    "4111111111111111 4111111111111111 411111111111 1111 12345678901234567890123",
    "x" * 3000 + "@" + "1" * 3000 + " " + "1." * 1000 + "a." * 1000,
    "a@" + "b." * 3000 + "c " + "1-2 " * 1000,
]


def test_plain_spans_match_the_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    found = personal.find_personal_data(docs).select("doc_id", personal.span_list("_plain").alias("spans")).collect()
    assert {r["doc_id"]: r["spans"] for r in found} == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_lone_digits_are_searched_too(spark):
    # Made up for the test: no text has two digits in a row.
    texts = ["use 8.8.8.8 as resolver", "card 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "call +4 9 3 0 1 2 3 4 5 6 7"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r["text"] for r in personal.redact(docs).orderBy("doc_id").collect()] == ["use [IP] as resolver", "card [CARD]", "call [PHONE]"]


def test_rules_add_spans_next_to_other_digits(spark):
    text = "call +1 (269) 555-3296 4524132264652876, or phone 212-555-0187. IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32"
    (row,) = personal.find_personal_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert [text[s["start"] : s["end"]] for s in row["_spans"]] == [
        "+1 (269) 555-3296", "4524132264652876", "212-555-0187", "GB82 WEST 1234 5698 7654 32",
    ]


def test_redaction(spark):
    rows = [(1, "é mail a.b@c.de and 10.0.0.1!", "x"), (2, None, "x"), (3, "clean 2024", "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    out = personal.redact(docs)
    assert out.columns == docs.columns
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["é mail [EMAIL] and [IP]!", None, "clean 2024", ""]
    assert personal.redact(spark.createDataFrame([], docs.schema)).count() == 0


def test_very_long_runs_stay_linear(spark):
    text = "x" * 2_000_000 + " " + "1" * 2_000_000 + " " + "1." * 3 + "a." * 1_000_000
    docs = spark.createDataFrame([(text,)], "text string")
    assert personal.find_personal_data(docs).select("_spans").first()["_spans"] == []
