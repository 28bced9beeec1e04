"""Personal data in texts: patterns propose spans, checksums confirm them, context words weigh them.

Everything is built from Spark's own string and array functions, so texts never
leave the JVM. Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
CONTEXT_CHARS = 40
MIN_SCORE = 0.5
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Rule:
    """One way to propose spans of a kind.

    ``pattern`` proposes, ``check`` names the validator that must confirm the match,
    ``score`` is the confidence without context; one of the ``context`` words
    within ``CONTEXT_CHARS`` before or after adds 0.3. ``plain`` rules need no
    minimum score, and spans of other rules never overlap theirs.
    """

    kind: str
    pattern: str
    check: str | None = None
    score: float = 0.6
    context: str = ""
    plain: bool = False


# Each start of a pattern that opens with a repeated class is anchored to where such
# a run can begin (after the last match or after another character), and repeats are
# possessive: this changes no match but keeps very long runs linear.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        plain=True,
    ),
    Rule(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check="octets",
        context="address|server|host|ip",
        plain=True,
    ),
    # A run of digits with single spaces or dashes, of 12 to 19 digits in all.
    Rule(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        check="luhn",
        score=0.7,
        context="card|visa|credit|payment",
        plain=True,
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check="phone",
        score=0.7,
        context="phone|call|tel|mobile|fax",
        plain=True,
    ),
    # Numbers that stand next to other digits, where the plain rules see one long run.
    Rule("card", r"(?<![0-9])[0-9]{13,19}+(?![0-9])", check="luhn", score=0.6, context="card|visa|credit|payment"),
    Rule(
        "card",
        r"(?<![0-9])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        check="luhn",
        score=0.6,
        context="card|visa|credit|payment",
    ),
    Rule(
        "phone",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        check="phone",
        score=0.6,
        context="phone|call|tel|mobile|fax",
    ),
    Rule(
        "phone",
        r"(?<![0-9+().-])(?<![0-9+][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9]|[.-][0-9])",
        score=0.4,
        context="phone|call|tel|mobile|fax",
    ),
    Rule(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        check="mod97",
        score=0.8,
        context="iban|account|bank",
    ),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """ISO 7064: country and check digits moved to the end, letters as 10 to 35, rest 1."""
    code = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4)), "")
    number = F.aggregate(
        moved,
        F.lit(0),
        lambda rest, c: F.when(c == "", rest)
        .when(c >= "A", (rest * 100 + F.ascii(c) - 55) % 97)
        .otherwise((rest * 10 + F.ascii(c) - 48) % 97),
    )
    return number == 1


CHECKS = {
    "octets": lambda v: F.forall(F.split(v, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))),
    "luhn": lambda v: F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
    "mod97": _mod97,
}


def _spans(rule: Rule, gaps: Column, values: Column) -> Column:
    """Confirmed spans of one rule, from the text between its matches and the matches."""
    steps = F.transform(values, lambda value, i: F.struct(i.alias("i"), value.alias("value")))
    empty = F.array().cast(SPAN)

    def add(state: Column, step: Column) -> Column:
        before, after = F.get(gaps, step["i"]), F.get(gaps, step["i"] + 1)
        start = state["at"] + F.length(before)
        end = start + F.length(step["value"])
        score = F.lit(rule.score)
        if rule.context:
            near = F.concat_ws(" ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS)))
            score = score + F.when(near.rlike(rf"(?i)\b(?:{rule.context})"), 0.3).otherwise(0.0)
        valid = CHECKS[rule.check](step["value"]) if rule.check else F.lit(True)
        if not rule.plain:
            valid = valid & (score >= MIN_SCORE)
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(rule.kind)).alias("rank"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            score.alias("score"),
        )
        found = F.when(valid, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(SPAN).alias("found"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.when(F.size(values) > 0, F.aggregate(steps, start, add, lambda state: state["found"])).otherwise(empty)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns: ``_plain`` and ``_spans``, arrays of spans.

    A span has start, rank (place of its kind in ``KINDS``), end, kind and score.
    ``_plain`` holds the confirmed matches of the plain rules, ``_spans`` those
    and what the other rules add without overlapping them, both by start and
    kind. Null and empty texts have no spans. Each row is handled on its own:
    there is no shuffle.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # All patterns but the first need a digit, so most texts are searched only once or twice.
    needs = {"email": F.contains(text, F.lit("@"))}
    any_digit = text.rlike("[0-9]")
    none = F.array().cast("array<string>")
    values = {
        f"_v{i}": F.when(needs.get(r.kind, any_digit), F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0))).otherwise(none)
        for i, r in enumerate(RULES)
    }
    found = docs.withColumns(values)
    gaps = {f"_g{i}": F.when(F.size(f"_v{i}") > 0, F.split(text, r.pattern)) for i, r in enumerate(RULES)}
    found = found.withColumns(gaps)
    found = found.withColumns({f"_s{i}": _spans(r, F.col(f"_g{i}"), F.col(f"_v{i}")) for i, r in enumerate(RULES)})
    plain = F.sort_array(F.concat(*(f"_s{i}" for i, r in enumerate(RULES) if r.plain)))
    added = F.array_distinct(F.concat(*(f"_s{i}" for i, r in enumerate(RULES) if not r.plain)))
    found = found.withColumns({"_plain": plain, "_added": added})
    free = F.filter(
        "_added", lambda a: ~F.exists("_plain", lambda p: (p["start"] < a["end"]) & (a["start"] < p["end"]))
    )
    found = found.withColumn("_spans", F.sort_array(F.concat("_plain", free)))
    return found.drop("_added", *(f"_{c}{i}" for c in "vgs" for i in range(len(RULES))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind, as ``[EMAIL]``.

    Overlapping spans become one. Null texts stay null; other columns and all rows stay.
    """
    # The row travels as one value, so that no column of its own can clash.
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_text")), "_text")
    text = F.col("_text")

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(
        "_spans", start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    )
    redacted = F.when(F.size("_spans") > 0, clean).otherwise(text)
    return found.select(*((redacted if name == text_col else F.col("_row")[name]).alias(name) for name in docs.columns))
