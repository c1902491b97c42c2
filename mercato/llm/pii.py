"""Personal data found by labelers that vote, with their reliabilities learned from agreement.

Patterns propose spans.  Three labelers vote on each: its format (checksums
and ranges), a gazetteer (domain endings, dialling codes, card issuers,
countries) and its context (words just before it).  Nobody labels the spans:
expectation-maximisation over the vote counts estimates how reliable each
labeler is and how probable each combination of votes is to be personal data.
These probabilities train the span classifier, a logistic regression over
votes, kind and length.  Spans that pass the base rules of their kind are
always reported; the classifier adds others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mercato.llm.spans import count_kind, digest, joined
from mercato.session import checkpointed
from mercato.sources.tables import table_path

BASE_KINDS = ("email", "ip", "card", "phone")

# Possessive repeats never give characters back, and a match starts where a run of its characters
# does or where the match before it ended: both keep scans linear on texts of any length.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+)] ?)\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
}
#: Text without these characters cannot match, which spares most texts the pattern.
NEEDED = {"email": "@", "phone": "+"}
GAZETTEER = {
    "email": r"(?i)\.(com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$",
    "ip": r"^(?!0+\.|10\.|127\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(3[47]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^\+(1|7|33|34|39|44|49|55|81|86|91)(?![0-9]{12})",
    "local_phone": r"^\(?[2-9]",
    "national_id": r"^(?!000|666|9)",
    "iban": r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
}
CONTEXT = {
    "email": r"(?i)mail|contact|write",
    "ip": r"(?i)\bip\b|host|server|address",
    "card": r"(?i)card|visa|credit|payment",
    "phone": r"(?i)phone|tel|call|fax|mobile",
    "local_phone": r"(?i)phone|tel|call|fax|mobile",
    "national_id": r"(?i)ssn|social|security|identity",
    "iban": r"(?i)iban|account|bank",
}
CONTEXT_CHARS = 40
#: Matches whose positions are added up together; time grows with this and with the matches of a text.
BLOCK = 128
_PLACED = "array<struct<start:int,value:string,before:string>>"
VOTES = ("format", "gazetteer", "context")


def _placed(pieces: Column, start: Column) -> Column:
    """Matches in a run of (gap, value) pieces that begins at ``start``; copies its result for every piece."""
    return F.aggregate(
        pieces,
        F.struct(start.alias("at"), F.array().cast(_PLACED).alias("found")),
        lambda done, x: F.struct(
            (done["at"] + _length(x)).alias("at"),
            F.when(x["value"].isNull(), done["found"])
            .otherwise(
                F.concat(
                    done["found"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(x["gap"])).alias("start"),
                            x["value"].alias("value"),
                            F.right(x["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
                        )
                    ),
                )
            )
            .alias("found"),
        ),
        lambda done: done["found"],
    )


def _length(piece: Column) -> Column:
    return F.length(piece["gap"]) + F.coalesce(F.length(piece["value"]), F.lit(0))


def _matches(text: Column, kind: str) -> Column:
    """Matches of a kind's pattern as (kind, start, value, before), by position."""
    pattern = F.lit(PATTERNS[kind])
    gaps, values = F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, pattern, F.lit(0))
    # Gaps and matches alternate, so their lengths add up to the positions: within blocks of pieces first, whose
    # starts then follow from the lengths of the blocks before.
    def in_blocks(pieces: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda k: F.slice(pieces, k * BLOCK + 1, F.lit(BLOCK)))

    # As the only element of an array, the pieces are found once and not again for each block.
    blocks = F.transform(F.array(F.arrays_zip(gaps.alias("gap"), values.alias("value"))), in_blocks)[0]
    placed = F.aggregate(
        blocks,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_PLACED}>").alias("found")),
        lambda done, block: F.struct(
            (done["at"] + F.aggregate(block, F.lit(0), lambda total, x: total + _length(x))).alias("at"),
            F.concat(done["found"], F.array(_placed(block, done["at"]))).alias("found"),
        ),
        lambda done: F.flatten(done["found"]),
    )
    some = F.regexp_like(text, pattern)
    if kind in NEEDED:
        some = F.contains(text, F.lit(NEEDED[kind])) & some
    names = ("start", "value", "before")
    return F.transform(
        F.when(some, placed), lambda m: F.struct(F.lit(kind).alias("kind"), *[m[n].alias(n) for n in names])
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether the Luhn checksum of a string of digits is right."""
    # Code points of the digits start at 48.
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.greatest(F.ascii(d) - 48, F.lit(0)) * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _format_vote(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.length(digits).between(16, 19) & luhn_valid(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == "national_id", ~value.rlike("-00-|-0000$"))
        .otherwise(True)
    )


def _by_kind(kind: Column, value: Column, patterns: dict[str, str]) -> Column:
    first, *rest = patterns.items()
    chain = F.when(kind == first[0], value.rlike(first[1]))
    return reduce(lambda c, p: c.when(kind == p[0], value.rlike(p[1])), rest, chain)


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: id and ``found``, proposed spans as (kind, start, end, format, gazetteer, context, long)."""
    found = docs.select(
        F.col(id_col),
        F.concat(*[F.coalesce(_matches(F.col(text_col), k), F.array().cast(_MATCHES)) for k in PATTERNS]).alias("m"),
    )
    voted = F.transform(
        "m",
        lambda m: F.struct(
            m["kind"].alias("kind"),
            m["start"].cast("long").alias("start"),
            (m["start"] + F.length(m["value"])).cast("long").alias("end"),
            _format_vote(m["kind"], m["value"]).cast("int").alias("format"),
            _by_kind(m["kind"], m["value"], GAZETTEER).cast("int").alias("gazetteer"),
            _by_kind(m["kind"], m["before"], CONTEXT).cast("int").alias("context"),
            (F.length(m["value"]) > 24).cast("int").alias("long"),
        ),
    )
    return found.select(id_col, voted.alias("found"))


_MATCHES = "array<struct<kind:string,start:int,value:string,before:string>>"


def vote_probabilities(counts: Sequence[Row], rounds: int = 50) -> list[float]:
    """Probability of being personal data for each row of vote counts (:data:`VOTES` and ``n``).

    Each labeler says yes to a share of true spans and to a share of others.
    Expectation-maximisation alternates between these shares and the
    probabilities; a few pseudo-counts keep shares off 0 and 1 and start
    from labelers that are right more often than not.
    """
    yes, no, prior = [0.8] * len(VOTES), [0.3] * len(VOTES), 0.5
    true: list[float] = []
    for _ in range(rounds):
        true = []
        for r in counts:
            a, b = prior, 1 - prior
            for k, v in enumerate(VOTES):
                a *= yes[k] if r[v] else 1 - yes[k]
                b *= no[k] if r[v] else 1 - no[k]
            true.append(a / (a + b))
        total, truly = sum(r["n"] for r in counts), sum(r["n"] * p for r, p in zip(counts, true))
        prior = (truly + 5) / (total + 10)
        for k, v in enumerate(VOTES):
            yes[k] = (sum(r["n"] * p for r, p in zip(counts, true) if r[v]) + 8) / (truly + 10)
            no[k] = (sum(r["n"] * (1 - p) for r, p in zip(counts, true) if r[v]) + 3) / (total - truly + 10)
    return true


def span_classifier(counts: Sequence[Row], rounds: int = 300) -> list[Row]:
    """Rows of ``counts`` that a logistic regression, fitted to their vote probabilities, takes as personal data."""
    kinds = sorted({r["kind"] for r in counts})
    inputs = [[1.0, *(float(r[v]) for v in VOTES), float(r["long"]), *(float(r["kind"] == k) for k in kinds)] for r in counts]
    truth, total = vote_probabilities(counts), sum(r["n"] for r in counts)
    weights = [0.0] * (5 + len(kinds))

    def chance(x: Sequence[float]) -> float:
        return 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))

    for _ in range(rounds):
        gaps = [r["n"] / total * (p - chance(x)) for r, p, x in zip(counts, truth, inputs)]
        weights = [w + 2.0 * (sum(g * x[j] for g, x in zip(gaps, inputs)) - 1e-4 * w) for j, w in enumerate(weights)]
    return [r for r, x in zip(counts, inputs) if chance(x) >= 0.5]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and ``personal_data``, spans as (kind, start, end) in code points; ``base`` has those of the rules alone.

    Base kinds (email, ip, card, phone) are reported wherever their rules
    hold, and any proposed span that the classifier accepts.  Null and empty
    texts have none; repeated rows are treated alike; an empty table gives an
    empty result; other columns are left out.
    """
    found = checkpointed(candidates(docs, id_col, text_col))
    spans = found.select(F.inline("found"))
    # One row for each kind and combination of votes, so a few hundred at most.
    counts = spans.groupBy("kind", *VOTES, "long").agg(F.count("*").alias("n")).collect()
    accepted = [_pattern_name(r) for r in span_classifier(counts)] if counts else []


    def sure(s: Column) -> Column:
        return s["kind"].isin(*BASE_KINDS) & (s["format"] == 1)

    def named(s: Column) -> Column:
        return F.concat_ws("/", s["kind"], *[s[v].cast("string") for v in (*VOTES, "long")])

    def plain(s: Column) -> Column:
        return F.struct(*[s[n].alias(n) for n in ("kind", "start", "end")])

    return found.select(
        id_col,
        F.transform(F.filter("found", lambda s: sure(s) | named(s).isin(accepted)), plain).alias("personal_data"),
        F.transform(F.filter("found", sure), plain).alias("base"),
    )


def _pattern_name(r: Row) -> str:
    return "/".join([r["kind"], *(str(r[v]) for v in (*VOTES, "long"))])


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans found."""
    found = find_personal_data(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[count_kind("base", kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        digest("base", BASE_KINDS, by_start=False).alias("base_sha256"),
        joined("personal_data", list(PATTERNS), by_start=False).alias("spans"),
    )
