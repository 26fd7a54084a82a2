"""Personal data in texts: patterned identifiers, and words that give them away.

Identifiers (mail and network addresses, card and phone numbers) are found by
pattern and checked.  A word can reveal such an entity without being one, as a
name does that stands beside the same mail address in text after text.  How
much a word t tells about an entity e is their pointwise mutual information,
PMI(e, t) = log2 p(e | t) / p(e), estimated from the words around every mention
in the corpus.  The entity's information content is IC(e) = -log2 p(e), and
IC - PMI is the doubt that remains once t is known.  Words that leave little
doubt are generalised to a placeholder; those that leave next to none are
removed.

Everything runs as Spark SQL expressions.  Patterns start only where a run of
their characters starts, so a long run is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast
from ..session import read_table
from .tables import stored

# Name, pattern and a character or pattern that every text with a match has.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
KINDS = [
    ("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    ("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", r"[0-9](?:[ -]?[0-9]){12}"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
]
TERM = len(KINDS)
SPAN = "struct<kind:int,at:int,end:int,value:string>"
LETTER = r"[\p{L}\p{M}\p{N}]"
NOT_LETTER = r"[^\p{L}\p{M}\p{N}]"
TERM_FORM = r"^\p{L}[\p{L}\p{M}\p{N}]+$"
CONTEXT_CHARS, CONTEXT_WORDS = 200, 8
BLOCK = 256
TERM_ROWS = 500_000


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, state: Column, step, kind: str, state_kind: str) -> Column:
    """Array of what ``step(state, item)`` emits as ``out``, with its ``state`` carried along; linear but for block copies."""
    zero = lambda at: F.struct(at.alias("state"), F.array().cast(f"array<{kind}>").alias("out")).cast(
        f"struct<state:{state_kind},out:array<{kind}>>")

    def one(acc: Column, item: Column) -> Column:
        return _bind(step(acc["state"], item), lambda new: F.struct(
            new["state"].alias("state"), F.concat(acc["out"], F.array(new["out"])).alias("out")).cast(
                f"struct<state:{state_kind},out:array<{kind}>>"))

    def block(acc: Column, number: Column) -> Column:
        part = F.aggregate(F.slice(items, number * BLOCK + 1, F.lit(BLOCK)), zero(acc["state"]), one)
        return _bind(part, lambda new: F.struct(new["state"].alias("state"), F.concat(acc["out"], new["out"]).alias("out")))

    blocks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
    return F.when(F.size(items) > 0, F.aggregate(blocks, zero(state), block)["out"]).otherwise(F.array().cast(f"array<{kind}>"))


def _matches(text: Column, pattern: Column, kind: Column) -> Column:
    """Every match with its place, from the lengths of the matches and of the gaps between them."""
    def place(found: Column) -> Column:
        steps = F.arrays_zip(F.transform(found["gaps"], F.length).alias("gap"), found["hits"].alias("hit"))
        steps = F.filter(steps, lambda s: s["hit"].isNotNull())
        return _bind(steps, lambda s: _running(s, F.lit(0), lambda at, x: F.struct(
            (at + x["gap"] + F.length(x["hit"])).alias("state"), F.struct(
                kind.alias("kind"), (at + x["gap"]).alias("at"), (at + x["gap"] + F.length(x["hit"])).alias("end"),
                x["hit"].alias("value")).alias("out")), SPAN, "int"))

    return _bind(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits")), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(_digits(value)), i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(_digits(value))), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})){3}$")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def identifiers(text: Column) -> Column:
    """Array of (kind, at, end, value) of all identifiers in a text, by kind, then place; null text: none.

    ``kind`` numbers the entries of KINDS; places count code points.  Matches of
    one kind do not overlap; those of different kinds may.
    """
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for i, (kind, pattern, hint) in enumerate(KINDS):
        hits = F.filter(_matches(text, F.lit(pattern), F.lit(i)), lambda s: _valid(kind, s["value"]))
        found.append(F.when(text.contains(hint) if hint == "@" else text.rlike(hint), hits).otherwise(none))
    return F.concat(*found)


def _entity(span: Column) -> Column:
    """One name for all ways to write an identifier."""
    return F.concat_ws(":", span["kind"].cast("string"), F.when(span["kind"] < 2, F.lower(span["value"])).otherwise(_digits(span["value"])))


def _around(text: Column, span: Column) -> Column:
    """The distinct words just before and after a span, without words that the end of the stretch may divide."""
    low = F.greatest(span["at"] - CONTEXT_CHARS, F.lit(0))
    words = lambda part: F.split(part, NOT_LETTER)
    before = _bind(words(F.substring(text, low + 1, span["at"] - low)), lambda w: F.when(
        low > 0, F.slice(w, F.lit(2), F.size(w) - 1)).otherwise(w))
    rest = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
    after = _bind(words(rest), lambda w: F.when(F.length(rest) == CONTEXT_CHARS, F.slice(w, F.lit(1), F.size(w) - 1)).otherwise(w))
    terms = lambda w: F.filter(w, lambda x: x.rlike(TERM_FORM))
    return F.array_distinct(F.concat(F.slice(F.reverse(terms(before)), 1, CONTEXT_WORDS), F.slice(terms(after), 1, CONTEXT_WORDS)))


def revealing_terms(docs: DataFrame, text: str = "text", contexts: int = 3, doubt: float = 1.0) -> DataFrame:
    """(term, entity, pmi, information, doubt) of words that leave at most ``doubt`` bits about an identifier.

    Words count as written, and a word must stand beside the entity in at least
    ``contexts`` different surroundings: copies of one passage are one piece of
    evidence.  Without such words the result is empty.
    """
    body = F.col(text)
    mentions = stored(docs.select(F.explode(_bind(identifiers(body), lambda spans: F.transform(spans, lambda s: F.struct(
        _entity(s).alias("entity"), _around(body, s).alias("words"))))).alias("m")).groupBy("m.entity", "m.words").count(), "mentions")
    sizes = mentions.groupBy("entity").agg(F.sum("count").alias("mentions"))
    near = stored(mentions.select("entity", "count", F.explode("words").alias("term")).groupBy("entity", "term").agg(
        F.sum("count").alias("near"), F.count(F.lit(1)).alias("contexts")).where(F.col("contexts") >= contexts), "near-terms")
    candidates = near.select("term", F.lit(True).alias("candidate")).distinct()
    if fits_broadcast(candidates, TERM_ROWS):
        candidates = F.broadcast(candidates)
    counts = stored(_words(docs, text).join(candidates, "term", "left").groupBy(
        F.when(F.col("candidate"), F.col("term")).alias("term")).count(), "term-counts")
    total = F.lit(counts.agg(F.sum("count")).first()[0])
    given = F.least(F.lit(1.0), F.col("near") / F.col("count"))
    return near.join(counts, "term").join(sizes, "entity").select(
        "term", "entity", F.log2(given * total / F.col("mentions")).alias("pmi"),
        F.log2(total / F.col("mentions")).alias("information"), F.abs(F.log2(given)).alias("doubt")).where(F.col("doubt") <= doubt)


def _words(docs: DataFrame, text: str, *others: Column) -> DataFrame:
    return docs.select(*others, F.explode(F.split(F.col(text), f"{NOT_LETTER}+")).alias("term")).where("term != ''")


def _text_key(text: str) -> list[Column]:
    return [F.xxhash64(text).alias("__key"), F.length(text).alias("__length")]


def personal_spans(docs: DataFrame, text: str = "text", out: str = "spans", contexts: int = 3, doubt: float = 1.0,
                   certain: float = 0.1) -> DataFrame:
    """``docs`` with an array of (kind, at, end, value): identifiers, then the words that reveal them.

    Words have the kind TERM, and ``value`` is their placeholder: empty for those
    that leave at most ``certain`` bits of doubt.  They are marked wherever they
    occur outside an identifier.  A null or empty text has no spans, repeated rows
    get the same spans, and an empty table gives an empty result.
    """
    found = docs.withColumn(out, identifiers(F.col(text)))
    terms = stored(revealing_terms(docs, text, contexts, doubt).groupBy("term").agg(F.min("doubt").alias("doubt")).select(
        "term", F.when(F.col("doubt") <= certain, "").otherwise("[word]").alias("mark")), "revealing-terms")
    if terms.isEmpty():
        return found
    small = fits_broadcast(terms, TERM_ROWS)
    held = _words(docs, text, *_text_key(text)).join(F.broadcast(terms) if small else terms, "term").groupBy(
        "__key", "__length").agg(F.collect_set(F.struct("term", "mark")).alias("__terms"))
    alternatives = F.array_join(F.transform("__terms", lambda t: t["term"]), "|")
    pattern = F.concat(F.lit(f"(?<!{LETTER})(?:"), alternatives, F.lit(f")(?!{LETTER})"))
    marks = F.map_from_entries("__terms")
    added = F.transform(F.filter(_matches(F.col(text), pattern, F.lit(TERM)), lambda s: ~F.exists(
        out, lambda k: (k["at"] < s["end"]) & (k["end"] > s["at"]))), lambda s: s.withField("value", marks[s["value"]]))
    return found.select("*", *_text_key(text)).join(held, ["__key", "__length"], "left").withColumn(
        out, F.when(F.col("__terms").isNull(), F.col(out)).otherwise(F.concat(out, added))).drop("__key", "__length", "__terms")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with identifiers replaced by their kind in brackets and words by their placeholder.

    Overlapping spans become one mark, that of the first; a text without spans is unchanged.
    """
    names = F.array(*[F.lit(f"[{kind}]") for kind, *_ in KINDS])
    piece = "struct<at:int,end:int,mark:string>"
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["at"], s["end"], F.when(
        s["kind"] == TERM, s["value"]).otherwise(F.get(names, s["kind"])).alias("mark"))))
    # Each piece runs from the end of the span before to its own start; a covered span adds nothing.
    pieces = _bind(ordered, lambda o: _running(F.concat(o, F.array(F.struct(
        F.length(text).alias("at"), F.length(text).alias("end"), F.lit("").alias("mark")))), F.lit(0), lambda end, s: F.struct(
            F.greatest(end, s["end"]).alias("state"), F.struct(end.alias("at"), F.greatest(end, s["at"]).alias("end"), F.when(
                s["at"] >= end, s["mark"]).otherwise("").alias("mark")).alias("out")), piece, "int"))

    def write(all_pieces: Column) -> Column:
        def block(number: Column) -> Column:
            part = F.slice(all_pieces, number * BLOCK + 1, F.lit(BLOCK))
            return _bind(part, lambda p: _bind(F.struct(p[0]["at"].alias("at"), F.substring(
                text, p[0]["at"] + 1, F.element_at(p, -1)["end"] - p[0]["at"]).alias("body")), lambda b: F.array_join(F.transform(
                    p, lambda x: F.concat(F.substring(b["body"], x["at"] - b["at"] + 1, x["end"] - x["at"]), x["mark"])), "")))
        return F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.size(all_pieces) - 1) / BLOCK).cast("int")), block), "")

    return F.when(F.size(spans) > 0, _bind(pieces, write)).otherwise(text)


def document_personal_data(spark, base: str) -> DataFrame:
    """Numbers and places of the personal data in every document."""
    found = personal_spans(read_table(spark, base, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(kind) for kind, *_ in KINDS], F.lit("term"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["at"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, (kind, *_) in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.filter("spans", lambda s: s["kind"] < TERM)).cast("binary"), 256).alias(
        "base_sha256"), written(F.col("spans")).alias("spans"))
