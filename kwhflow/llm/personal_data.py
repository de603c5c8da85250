"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a DataFrame expression. A text is split at a pattern's matches, so that the lengths of the
pieces and of the matches between them give every position. The patterns are possessive, and one that
begins with a run of characters may only start where such a run does, so no text takes quadratic time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwhflow.llm.arrays import Pieces, let, running_totals

CONTEXT_CHARS = 40
SPAN = "struct<start:long,rank:int,end:long,kind:string,score:double>"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. `words` near a span, before it, raise its score from `score` by 0.2.

    `ahead` is for a kind whose spans can overlap: its first group looks ahead at the whole span, while the
    pattern itself takes in only the start, so that a span that fails its check hides none that begins within it.
    """

    name: str
    pattern: str
    needs: str  # a cheap pattern that every text with a match has
    score: float
    words: str
    base: bool = True
    ahead: bool = False


# Characters of an account, by the country codes that have accounts of that length.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI BF CF CG CM DJ FR GA GR IT KM MC MG MR SM TD",
    28: "AL AZ BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}


def _account() -> str:
    """An account in groups of four, as long as its country has them; that of another country, up to its last group."""
    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{last}}}" if last else "")

    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, codes in ACCOUNT_LENGTHS.items()]
    others = (f"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})"
              "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
    return "|".join([*known, others])


def _from_run(characters: str) -> str:
    """Only the start of a run of these characters, or the end of the match before."""
    return rf"(?:\G|(?<![{characters}]))"


KINDS = (
    Kind("email", _from_run("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.8,
         "mail|contact|write"),
    Kind("ip", _from_run("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, "ip|address|server|host"),
    Kind("card", _from_run("0-9") + r"[0-9](?:[ -]?[0-9])++", "[0-9][ -]?[0-9]", 0.7, "card|visa|master|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.6, "phone|call|tel|fax|mobile"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=({_account()}))[A-Z]{{2}}[0-9]{{2}}", "[A-Z]{2}[0-9]{2}", 0.8, "iban|account|bank",
         base=False, ahead=True),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second one from the right counts double, less 9 if above 9."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + let(digit * (1 + i % 2), lambda d: F.when(d > 9, d - 9).otherwise(d))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an IBAN leaves 1 modulo 97, its first four characters last and letters read as 10 to 35."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def add(rest: Column, character: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), character) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        return let(_digits(match), lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return passes_mod97(F.replace(match, F.lit(" ")))
    return F.lit(True)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """The confirmed spans of one kind, in order."""
    def located(matches: Column) -> Column:
        def ends(pieces: Column, wholes: Column) -> Column:
            both = F.zip_with(matches, F.slice(pieces, 1, F.size(matches)), lambda m, p: F.length(m) + F.length(p))

            def span(totals: Column, match: Column, i: Column) -> Column:
                start, whole = F.get(totals, i) - F.length(match), F.get(wholes, i) if kind.ahead else match
                return F.struct(
                    start.alias("start"), F.lit(rank).alias("rank"),
                    (start + F.length(whole) if kind.ahead else F.get(totals, i)).alias("end"), F.lit(kind.name).alias("kind"),
                    F.when(F.lower(F.right(F.get(pieces, i), F.lit(CONTEXT_CHARS))).rlike(kind.words), kind.score + 0.2)
                    .otherwise(kind.score).alias("score"), _confirmed(kind.name, whole).alias("confirmed"))

            return let(running_totals(F.transform(both, lambda n: n.cast("long"))), lambda totals: F.filter(
                F.transform(matches, lambda match, i: span(totals, match, i)), lambda s: s["confirmed"]))

        pieces = F.split(text, kind.pattern)
        spans = (let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1)), lambda wholes: let(
            pieces, lambda p: ends(p, wholes))) if kind.ahead else let(pieces, lambda p: ends(p, matches)))
        found = F.transform(spans, lambda s: s.dropFields("confirmed"))
        return F.when(F.size(matches) > 0, found.cast(f"array<{SPAN}>"))

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), located)
    return F.coalesce(F.when(text.rlike(kind.needs), found), F.array().cast(f"array<{SPAN}>"))


def with_spans(documents: DataFrame, name: str) -> DataFrame:
    """The documents with a column of all their spans of personal data, by start and kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.withColumn(name, F.array_sort(F.concat(*(
        _spans(text, rank, kind) for rank, kind in enumerate(KINDS)))))


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per document with the number and places of its personal data.

    `spans` lists kind:start:end in code points, the end exclusive; `scores` has their scores in the same
    order. `base_sha256` is a digest of the list without accounts, which are found in addition to the
    plain kinds. Null and empty texts have none. Repeated rows come back repeated.
    """
    base = [kind.name for kind in KINDS if kind.base]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = with_spans(documents.select("doc_id", "text"), "found").select("doc_id", "found")
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), F.transform("found", lambda s: s["score"]).alias("scores"))


def redact(documents: DataFrame, least_score: float = 0.0) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, such as `<email>`.

    Where spans overlap, they are replaced together, by the kind of the first. Null and empty texts stay as they
    are, repeated rows stay repeated, and the time grows with the length of a text, however many spans it has.
    """
    column = reduce(lambda name, taken: name + "_" if name in taken else name, [documents.columns] * 99, "found")

    def replaced(spans: Column, ends: Column, text: Pieces) -> Column:
        """`ends` has the furthest end of the first span, the first two, and so on."""
        after = F.transform(spans, lambda s, i: F.struct(
            F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("end"), s["start"].alias("start"), s["kind"].alias("kind")))
        apart = F.filter(after, lambda s: s["start"] >= s["end"])
        return F.concat(
            F.array_join(F.transform(apart, lambda s: F.concat(
                text.between(s["end"], s["start"]), F.lit("<"), s["kind"], F.lit(">"))), ""),
            text.between(F.element_at(ends, -1), F.length("text").cast("long")))

    def redacted(spans: Column) -> Column:
        return let(running_totals(F.transform(spans, lambda s: s["end"]), F.greatest), lambda ends: let(
            Pieces.cut(F.col("text")), lambda blocks: replaced(spans, ends, Pieces(blocks))))

    chosen = F.filter(column, lambda s: s["score"] >= least_score)
    return (with_spans(documents, column).withColumn(column, chosen)
            .withColumn("text", F.when(F.size(column) > 0, redacted(F.col(column))).otherwise(F.col("text")))
            .drop(column))
