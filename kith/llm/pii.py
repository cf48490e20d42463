"""Finding and removing personal data, in DataFrame functions only.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked.  They are the protected entities.  Words near an entity can
give it away even after it is removed, so the corpus decides which do: a word
discloses an entity to the degree that seeing the word settles whether the entity
is present (pointwise mutual information, as a share of the entity's own
information content).  Words past the upper threshold are removed, those past the
lower one replaced by a general term.

Most entities occur once, so the evidence is pooled: a word also discloses an entity
if it signals entities of that kind, whatever their values.  Neither a document nor
its copies are evidence for its own words, or every word that occurs nowhere else
would count.  Only a word that is itself part of an entity needs no other document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.llm.minhash import once
from kith.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")

# Share of an entity's information that a word must give away.
GENERALISE_AT = 0.8
REMOVE_AT = 0.95

# Documents without any signal that are added to those with a word, so that few documents prove little.
SMOOTHING = 1.0

SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"

# A match may begin where the last one ended or where its leading run begins; the
# possessive quantifiers keep the search linear in texts without any white space.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"(?<![\p{L}\p{M}\p{N}_])[\p{L}\p{M}]++(?![\p{N}_])"

_EDGE = "\x01"


def matches(text: Column, pattern: str, kind: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches as spans, counted in code points; only those whose value is ``wanted``."""
    pieces = F.split(F.regexp_replace(text, pattern, f"{_EDGE}$0{_EDGE}"), _EDGE)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(False).alias("inside"), F.array().cast(SPAN_TYPE).alias("spans"))

    def step(so_far: Column, piece: Column) -> Column:
        end = so_far["at"] + F.char_length(piece)
        span = F.struct(F.lit(kind).alias("kind"), so_far["at"].alias("start"), end.alias("end"), piece.alias("value"))
        taken = so_far["inside"] & wanted(piece) if wanted else so_far["inside"]
        spans = F.when(taken, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), (~so_far["inside"]).alias("inside"), spans.alias("spans"))

    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.char_length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_card(span: Column) -> Column:
    digits = _digits(span["value"])
    return F.when(F.char_length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)


def without_marks(text: Column) -> Column:
    """The text, null as empty, without the mark that splits it at matches; no pattern takes either character."""
    plain = F.coalesce(text, F.lit(""))
    return F.when(F.contains(plain, F.lit(_EDGE)), F.translate(plain, _EDGE, "\x02")).otherwise(plain)


def find_entities(text: Column) -> Column:
    """Protected entities of each text, by kind and then by place.  Null counts as empty."""
    none = F.array().cast(SPAN_TYPE)
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

    def found(t: Column) -> Column:
        ips = F.filter(matches(t, IP, "ip"), lambda s: s["value"].rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        phones = F.filter(
            matches(t, PHONE, "phone"), lambda s: F.char_length(_digits(s["value"])).between(8, 15)
        )
        return F.concat(
            F.when(F.contains(t, F.lit("@")), matches(t, EMAIL, "email")).otherwise(none),
            F.when(t.rlike(r"[0-9]\.[0-9]"), ips).otherwise(none),
            F.when(t.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), F.filter(matches(t, CARD, "card"), _is_card)).otherwise(none),
            F.when(F.contains(t, F.lit("+")), phones).otherwise(none),
        )

    return once(without_marks(text), found)


def disclosing_words(text: Column, entities: Column, removed: Column, generalised: Column) -> Column:
    """Spans of the words whose hashes are listed, without those that are part of an entity."""
    hashed = lambda word: F.xxhash64(F.lower(word))
    listed = lambda word: F.array_contains(removed, hashed(word)) | F.array_contains(generalised, hashed(word))
    named = lambda w: w.withField("kind", F.when(F.array_contains(removed, hashed(w["value"])), "removed").otherwise("generalised"))
    words = matches(without_marks(text), WORD, "term", listed)
    part = lambda w: F.exists(entities, lambda e: (e["start"] < w["end"]) & (w["start"] < e["end"]))
    return F.transform(F.filter(words, lambda w: ~part(w)), named).cast(SPAN_TYPE)


def word_hashes(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}_]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w.rlike(r"^[\p{L}\p{M}]+$")), lambda w: F.xxhash64(w)))


def disclosures(found: DataFrame, source: DataFrame) -> DataFrame:
    """``(row_key, removed, generalised)``: hashes of the words that disclose an entity of a document.

    ``found`` has the documents with entities, and how many ``copies`` of each there are in ``source``.
    """
    total = float(max(source.count(), 1))
    kind, value = lambda s: F.xxhash64(s["kind"]), lambda s: F.xxhash64(s["kind"], s["value"])
    values, terms = F.array_distinct(F.transform("spans", value)), word_hashes(F.col("text"))
    # Copies hold the same entities, and the same word has the lowest hash.
    origin = F.xxhash64(F.array_sort(values), F.array_min(terms))
    rows = found.select("row_key", "copies", "spans", terms.alias("terms"), origin.alias("origin"))
    # What a word can signal: an entity of some kind, or one with a certain value.
    signals = F.array_distinct(F.concat(F.transform("spans", kind), F.transform("spans", value)))
    present = rows.select("row_key", F.explode(signals).alias("signal"), "copies")
    with_signal = present.groupBy("signal").agg(F.sum("copies").alias("n_signal")).where(F.col("n_signal") < total)
    repeated = present.join(with_signal.where("n_signal > 1"), "signal").select("row_key", "signal")
    beside = repeated.join(rows.select("row_key", F.explode("terms").alias("term")), "row_key").withColumn("inside", F.lit(0))
    inside = (
        rows.select("row_key", F.explode("spans").alias("span"))
        .select("row_key", value(F.col("span")).alias("signal"), F.explode(word_hashes(F.col("span.value"))).alias("term"))
        .withColumn("inside", F.lit(1))
    )
    pairs = beside.unionByName(inside).groupBy("row_key", "signal", "term").agg(F.max("inside").alias("inside"))
    together = (
        pairs.join(rows.select("row_key", "copies", "origin"), "row_key")
        .groupBy("signal", "term", "origin").agg(F.sum("copies").alias("copies"), F.max("inside").alias("inside"))
        .groupBy("signal", "term").agg(
            F.sum("copies").alias("n_both"),
            (F.count(F.lit(1)) - 1 + F.max("inside")).alias("n_others"),
        )
        .where("n_others > 0")
    )
    with_term = (
        source.select(F.explode(word_hashes(F.col("text"))).alias("term")).groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_term"))
    )
    chance = F.col("n_signal") / total
    without = F.col("n_term") - F.col("n_both")
    seen = (F.col("n_others") + SMOOTHING * chance) / (F.col("n_others") + without + SMOOTHING)
    disclosing = (
        together.join(with_signal, "signal").join(with_term, "term")
        .select("signal", "term", (F.log(seen / chance) / -F.log(chance)).alias("share"))
        .where(F.col("share") >= GENERALISE_AT)
    )
    past_upper = F.col("share") >= REMOVE_AT
    return (
        pairs.join(disclosing, ["signal", "term"]).groupBy("row_key", "term").agg(F.max("share").alias("share"))
        .groupBy("row_key").agg(
            F.collect_list(F.when(past_upper, F.col("term"))).alias("removed"),
            F.collect_list(F.when(~past_upper, F.col("term"))).alias("generalised"),
        )
    )


def find_spans(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(row_key, spans, terms)`` for every document that holds personal data.

    ``row_key`` is ``row_key(id_column, text_column)`` of the document.  ``spans``
    are its entities, ``terms`` the disclosing words: their kind is ``removed`` or
    ``generalised``.  Documents without personal data have no row.
    """
    source = documents.select(
        row_key(id_column, text_column).alias("row_key"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    found = cut_lineage(
        source.select("row_key", "text", find_entities(F.col("text")).alias("spans")).where(F.size("spans") > 0)
        .groupBy("row_key").agg(F.first("text").alias("text"), F.first("spans").alias("spans"), F.count(F.lit(1)).alias("copies"))
    )
    terms = disclosing_words(F.col("text"), F.col("spans"), F.col("removed"), F.col("generalised"))
    return found.join(disclosures(found, source), "row_key", "left").select(
        "row_key", "spans", F.when(F.col("removed").isNull(), F.array().cast(SPAN_TYPE)).otherwise(terms).alias("terms")
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Key of a document's id and text together; repeated rows share it."""
    return F.xxhash64(id_column, F.coalesce(text_column, F.lit("")))


def sanitised(text: Column, spans: Column, terms: Column) -> Column:
    """Each text with its entities masked and its disclosing words removed or generalised.

    Of overlapping spans the later one only masks what the earlier one left.
    """
    ordered = F.array_sort(
        F.transform(F.concat(spans, terms), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    )
    mask = lambda kind: (
        F.when(kind == "removed", F.lit("")).when(kind == "generalised", F.lit("[WORD]")).otherwise(F.concat(F.lit("["), F.upper(kind), F.lit("]")))
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, span: Column) -> Column:
        at = so_far["at"]
        kept = F.substr(text, (at + 1).cast("int"), F.greatest(span["start"] - at, F.lit(0)).cast("int"))
        parts = F.when(span["end"] > at, F.concat(so_far["parts"], F.array(kept, mask(span["kind"])))).otherwise(so_far["parts"])
        return F.struct(F.greatest(at, span["end"]).alias("at"), parts.alias("parts"))

    def finish(done: Column) -> Column:
        rest = F.substr(text, (done["at"] + 1).cast("int"), F.char_length(text))
        return F.concat(F.array_join(done["parts"], ""), rest)

    return F.aggregate(ordered, start, step, finish)


def sanitise(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with personal data taken out of the text; all other columns stay.

    Null texts stay null.  Rows without personal data are unchanged.
    """
    found = find_spans(documents, id_column, text_column)
    here, columns = documents.alias("here"), [c for c in documents.columns if c != text_column]
    joined = here.join(found.alias("found"), row_key(f"here.{id_column}", f"here.{text_column}") == F.col("found.row_key"), "left")
    clean = F.when(F.col("found.row_key").isNull(), F.col(f"here.{text_column}")).otherwise(
        sanitised(F.col(f"here.{text_column}"), F.col("found.spans"), F.col("found.terms"))
    )
    return joined.select(*[F.col(f"here.`{c}`") for c in columns], clean.alias(text_column)).select(documents.columns)
