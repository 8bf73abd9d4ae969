"""Personal data in texts: what patterns find, and words that give it away all the same.

Everything runs as DataFrame expressions. Positions count characters (code points).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.lineage import written

#: Characters on either side of a value that count as its surroundings.
REACH = 200
#: Bits that may remain unknown about a value when a word is seen: with one bit, a word gives a value
#: away if at least half of its occurrences stand near it.
UNKNOWN_BITS = 1.0
#: Different surroundings in which a word and a value must meet before they count as linked.
SUPPORT = 3
WORD = r"[\p{L}\p{N}]{3,}+"
#: Numbers added up at once, see :func:`starts`.
CHUNK = 256

# Each pattern begins where a run of its characters begins and never gives characters back. It finds
# the same as the plain pattern beside it, in time that grows with the text and without recursion.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def starts(lengths: Column) -> Column:
    """For each length the sum of those before it, added up by chunks and then within them."""

    def chunks(lengths: Column) -> Column:
        last = F.greatest(F.size(lengths) - 1, F.lit(0))
        numbers = F.sequence(F.lit(0), F.floor(last / CHUNK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(lengths, i * CHUNK + 1, CHUNK))

    def within(chunk: Column, before: Column) -> Column:
        return F.transform(chunk, lambda _, k: before + _total(F.slice(chunk, F.lit(1), k)))

    def joined(chunks: Column, totals: Column) -> Column:
        return F.flatten(F.transform(chunks, lambda chunk, i: let(_total(F.slice(totals, F.lit(1), i)), lambda b: within(chunk, b))))

    return let(let(lengths, chunks), lambda c: let(F.transform(c, _total), lambda totals: joined(c, totals)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the sum of the digits, every second one from the right doubled, ends in 0."""
    reverse = F.reverse(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(reverse, i, F.lit(1)).cast("int") * (2 - i % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return _total(F.transform(F.sequence(F.lit(1), F.length(digits)), worth)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether something that looks like an address or number can be one."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return let(_digits(value), lambda d: F.when(F.length(d).between(13, 19), _passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str | Column) -> Column:
    """Leftmost matches that do not overlap, as an array of ``start``, ``end``, ``value``, and the text
    ``before`` and ``after`` up to the next match, at most REACH characters of it."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, pattern, F.lit(-1)).alias("gaps")
    )

    def located(parts: Column) -> Column:
        found, gaps = parts["found"], parts["gaps"]
        steps = F.transform(found, lambda value, i: F.length(value) + F.length(gaps[i]))
        return F.zip_with(
            F.transform(found, lambda value, i: F.struct(value.alias("value"), gaps[i].alias("gap"), gaps[i + 1].alias("next"))),
            starts(steps),
            lambda m, start: F.struct(
                (start + F.length(m["gap"])).alias("start"),
                (start + F.length(m["gap"]) + F.length(m["value"])).alias("end"),
                m["value"].alias("value"),
                F.right(m["gap"], F.lit(REACH)).alias("before"),
                F.left(m["next"], F.lit(REACH)).alias("after"),
            ),
        )

    return let(parts, lambda p: F.when(F.size(p["found"]) > 0, located(p)).otherwise(F.array().cast(MATCHES)))


MATCHES = "array<struct<start: int, end: int, value: string, before: string, after: string>>"
#: A text without this has no match, which is quicker to see.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}


def _values(text: Column, kind: str) -> Column:
    found = F.filter(matches(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"]))
    return F.when(text.contains(NEEDS[kind]), found).otherwise(F.array().cast(MATCHES)) if kind in NEEDS else found


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def disclosing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words that give a personal value away wherever they stand, and what may stand in their place.

    Columns: ``term`` (lower case), ``information`` (bits a value holds, from how rare its
    surroundings are), ``disclosed`` (bits of it that the word gives, their pointwise mutual
    information) and ``general``: the word's initial if that discloses no value, else empty.

    A word is compared with every value it stands near, over all texts, and the value it gives away
    most of decides. Copies of a passage are one observation: surroundings are told apart by the least
    hash of their word pairs, which near copies mostly share, and at least SUPPORT and half of all must
    differ.
    """
    content = F.col(text)
    meetings = (F.transform(_values(content, kind), partial(_meeting, kind)) for kind in PATTERNS)
    near = (
        docs.select(F.explode(F.concat(*meetings)).alias("m"))
        .select("m.*")
        .withColumn("place", F.array_min(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))))
        .select("value", "place", F.explode("words").alias("term"))
    )
    together = written(
        near.groupBy("term", "value").agg(F.count("*").alias("together"), F.count_distinct("place").alias("places"))
    )
    used = written(docs.select(F.explode(_words(content)).alias("term")).groupBy("term").agg(F.count("*").alias("used")))
    around = together.groupBy("value").agg(F.sum("together").alias("around"))
    everything = used.agg(F.sum("used")).scalar()

    def bits(pairs: DataFrame) -> DataFrame:
        """Information of the value, and what the term discloses of it."""
        rows = pairs.join(around, "value").withColumn("everything", everything)
        known = F.least(F.col("together") / F.col("used"), F.lit(1.0))
        information = F.log2(F.col("everything") / F.col("around"))
        return rows.withColumn("information", information).withColumn("disclosed", information + F.log2(known))

    too_much = (F.col("disclosed") >= F.col("information") - UNKNOWN_BITS) & (F.col("disclosed") > 0)
    supported = (F.col("places") >= SUPPORT) & (2 * F.col("places") >= F.col("together"))
    terms = (
        bits(together.where(supported).join(used, "term"))
        .where(too_much)
        .groupBy("term")
        .agg(F.max_by(F.struct("information", "disclosed"), "disclosed").alias("bits"))
        .select("term", "bits.*", F.left("term", F.lit(1)).alias("initial"))
    )
    initial = F.left("term", F.lit(1)).alias("initial")
    telling = (
        bits(
            together.groupBy(initial, "value").agg(F.sum("together").alias("together"))
            .join(used.groupBy(initial).agg(F.sum("used").alias("used")), "initial")
        )
        .where(too_much)
        .select("initial", F.lit("").alias("nothing"))
        .distinct()
    )
    general = F.coalesce("nothing", F.concat(F.upper("initial"), F.lit(".")))
    return terms.join(telling, "initial", "left").select("term", "information", "disclosed", general.alias("general"))


def _meeting(kind: str, match: Column) -> Column:
    """A value, without the ways to write it, and the words around it that are no values themselves."""
    value = F.lower(match["value"]) if kind in ("email", "ip") else _digits(match["value"])
    around = F.concat(match["before"], F.lit(" "), match["after"])
    for pattern in PATTERNS.values():
        around = F.regexp_replace(around, pattern, " ")
    return F.struct(F.concat(F.lit(f"{kind}:"), value).alias("value"), _words(around).alias("words"))


def _with_terms(docs: DataFrame, text: str) -> DataFrame:
    """Documents with ``_text``, empty for null, and ``_terms``: its disclosing words by what replaces them."""
    rows = docs.withColumn("_text", F.coalesce(text, F.lit(""))).withColumn("_digest", F.md5("_text"))
    terms = written(disclosing_terms(docs, text).select("term", "general"))
    if terms.isEmpty():
        return rows.withColumn("_terms", F.lit(None).cast("map<string, string>")).drop("_digest")
    used = rows.select("_digest", F.explode(F.array_distinct(_words(F.col("_text")))).alias("term"))
    # Equal texts have equal words, so the digest can stand for a row.
    found = written(
        used.join(terms, "term").groupBy("_digest").agg(F.collect_set(F.struct("term", "general")).alias("_found"))
    )
    return rows.join(found, "_digest", "left").withColumn("_terms", F.map_from_entries("_found")).drop("_digest", "_found")


def _term_pattern(terms: Column) -> Column:
    words = F.array_join(F.map_keys(terms), "|")
    return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), words, F.lit(r")(?![\p{L}\p{N}])"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Places of personal data in each whole text.

    Columns: the key, and an array of ``start``, ``end`` (exclusive) and ``value`` for each kind:
    ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits with a valid check digit), ``phone``
    (9 to 15 digits) and ``term``, words that :func:`disclosing_terms` finds. Kinds may overlap. Null and
    empty texts have none; repeated rows are judged alike.
    """
    rows = _with_terms(docs.select(F.col(key).alias("_key"), F.col(text).alias("_raw")), "_raw")
    terms = F.when(F.col("_terms").isNotNull(), matches(F.col("_text"), _term_pattern(F.col("_terms"))))
    found = {kind: _values(F.col("_text"), kind) for kind in PATTERNS} | {TERM: F.coalesce(terms, F.array().cast(MATCHES))}

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))

    return rows.select(F.col("_key").alias(key), *(places(spans).alias(kind) for kind, spans in found.items()))


def sanitised(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents without personal data: values become the name of their kind, such as ``<email>``, and
    disclosing words their initial or nothing. A null text stays null; other columns are kept."""

    def replaced(content: Column, pattern: str | Column, by: Callable[[Column], Column]) -> Column:
        parts = F.struct(
            F.regexp_extract_all(content, F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(0)).alias("found"),
            F.split(content, pattern, F.lit(-1)).alias("gaps"),
        )
        return let(parts, lambda p: F.array_join(F.transform(p["gaps"], lambda gap, i: F.concat(gap, F.coalesce(by(F.get(p["found"], i)), F.lit("")))), ""))

    rows = _with_terms(docs, text)
    clean = F.col("_text")
    for kind in PATTERNS:
        clean = replaced(clean, PATTERNS[kind], lambda v, k=kind: F.when(v.isNotNull() & is_valid(k, v), F.lit(f"<{k}>")).otherwise(v))
    terms = F.col("_terms")
    hidden = replaced(clean, _term_pattern(terms), lambda v: F.element_at(terms, F.lower(v)))
    clean = F.when(F.col(text).isNotNull(), F.when(terms.isNotNull(), hidden).otherwise(clean))
    return rows.withColumn(text, clean).select(*docs.columns)
