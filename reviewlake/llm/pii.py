"""Personal data in texts: fixed formats first, then identifiers found by the words around them.

Emails, IP addresses, card and phone numbers are found by their format. They are also seeds: the words
around them are patterns, and a pattern that mostly surrounds known identifiers of one kind vouches for the
other identifier-like words (those with a digit or an @) that it surrounds, such as an address with a typo or
a number in a local format. Patterns and instances form a graph over the whole corpus; confidence passes from
instances to patterns and back for a few rounds. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.shared import written

KINDS = ("email", "ip", "card", "phone")
#: Formats of each kind. Possessive quantifiers and look-behinds keep the search linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a kind to be searched for at all.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: A word with a digit or an @.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Rounds of scoring; known instances that a pattern needs; confidence that patterns and instances need.
ROUNDS, LEAST_SEEDS, CONFIDENCE = 3, 5, 0.8
#: Characters around an identifier in which its neighbouring words are looked for.
WINDOW = 60
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _matches(text: Column, pattern: str) -> Column:
    """Array of (hit, start, end) of a pattern's matches, places in code points."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["hit"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(
            F.struct(part["hit"].alias("hit"), start.alias("start"), end.alias("end")))).alias("found"))

    none = F.array().cast("array<struct<hit:string,start:int,end:int>>")
    return F.aggregate(F.filter(parts, lambda p: p["hit"].isNotNull()),
                       F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _found(text: Column, kind: str) -> Column:
    """Spans of one kind found by its format."""
    hits = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["hit"]))
    return F.transform(hits, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).cast(_SPANS)


def _by_format(text: Column) -> Column:
    """Spans of all kinds found by their format, by kind and start."""
    hints = [F.contains(text, F.lit(HINTS[kind])) & (F.lit(True) if kind == "email" else text.rlike("[0-9]")) for kind in KINDS]
    return F.concat(*(F.when(hint, _found(text, kind)).otherwise(F.array().cast(_SPANS)) for kind, hint in zip(KINDS, hints, strict=True)))


def _around(text: Column, start: Column, end: Column) -> Column:
    """Patterns of the place from ``start`` to ``end``: two words before it, and one on each side."""
    before = F.split(F.trim(F.regexp_replace(F.substring(text, F.greatest(start - WINDOW, F.lit(0)) + 1, F.least(start, F.lit(WINDOW))), r"\s+", " ")), " ")
    after = F.split(F.trim(F.regexp_replace(F.substring(text, end + 1, F.lit(WINDOW)), r"\s+", " ")), " ")
    last, second = F.lower(F.element_at(before, -1)), F.lower(F.coalesce(F.try_element_at(before, F.lit(-2)), F.lit("")))
    return F.array(F.concat_ws(" ", second, last, F.lit("_")), F.concat_ws(" ", last, F.lit("_"), F.lower(F.element_at(after, 1))))


def _scanned(docs: DataFrame, *kept: Column) -> DataFrame:
    """The columns ``kept``, a row number, spans by format, and places of other identifier-like words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    row = docs.select(*kept, text.alias("_text")).withColumn("_base", _by_format(F.col("_text")))
    others = F.when(F.col("_text").rlike("[0-9@]"), _matches(F.col("_text"), IDENTIFIER)).otherwise(
        F.array().cast("array<struct<hit:string,start:int,end:int>>"))
    # Punctuation around a word isn't part of it.
    bare = F.transform(others, lambda m: F.struct(
        F.regexp_replace(m["hit"], r"^[^\p{L}0-9@+]+|[^\p{L}0-9]+$", "").alias("hit"),
        (m["start"] + F.length(F.regexp_extract(m["hit"], r"^[^\p{L}0-9@+]*", 0))).alias("start")))
    free = F.filter(bare, lambda m: (F.length(m["hit"]) > 0) & ~F.exists(
        "_base", lambda s: (s["start"] < m["start"] + F.length(m["hit"])) & (m["start"] < s["end"])))
    known = F.transform("_base", lambda s: F.struct(
        s["kind"].alias("kind"), F.substring(F.col("_text"), s["start"] + 1, s["end"] - s["start"]).alias("hit"), s["start"].alias("start"), s["end"].alias("end")))
    unknown = F.transform(free, lambda m: F.struct(
        F.lit(None).cast("string").alias("kind"), m["hit"].alias("hit"), m["start"].alias("start"), (m["start"] + F.length(m["hit"])).alias("end")))
    places = F.transform(F.concat(known, unknown), lambda m: F.struct(
        m["kind"].alias("kind"), F.lower(m["hit"]).alias("instance"), m["start"].alias("start"), m["end"].alias("end"),
        _around(F.col("_text"), m["start"], m["end"]).alias("patterns")))
    out = row.withColumn("_places", places).withColumn("_row", F.monotonically_increasing_id())
    return written(out.drop("_text"), "scanned-texts")


def _discovered(scanned: DataFrame) -> DataFrame:
    """(_row, _extra): spans that only the words around them give away."""
    places = scanned.select("_row", F.explode("_places").alias("p")).select("_row", "p.*")
    edges = places.select("kind", "instance", F.explode("patterns").alias("pattern")).distinct()
    edges = written(edges, "pattern-instances")
    sizes = edges.groupBy("pattern").agg(F.countDistinct("instance").alias("instances"))
    seeds = edges.where("kind IS NOT NULL").select("kind", "instance", F.lit(1.0).alias("belief")).distinct()
    beliefs = seeds
    for _ in range(ROUNDS):
        # A pattern is as good as the share of its instances that are believed to be of one kind.
        votes = edges.select("pattern", "instance").distinct().join(beliefs, "instance").groupBy("pattern", "kind").agg(
            F.sum("belief").alias("votes"))
        good = written(votes.where(F.col("votes") >= LEAST_SEEDS).join(sizes, "pattern").select(
            "pattern", "kind", (F.col("votes") / F.col("instances")).alias("trust")).where(F.col("trust") >= CONFIDENCE), "good-patterns")
        # An unknown instance is as good as the patterns that vouch for it, taken as independent.
        vouched = edges.where("kind IS NULL").select("pattern", "instance").join(good, "pattern").groupBy("instance", "kind").agg(
            (1 - F.exp(F.sum(F.log(1.000001 - F.col("trust"))))).alias("belief"))
        beliefs = written(seeds.unionByName(vouched.select("kind", "instance", "belief")).groupBy("kind", "instance").agg(F.max("belief").alias("belief")), "beliefs")
    unseen = places.where("kind IS NULL").select("_row", "start", "end", F.explode("patterns").alias("pattern"))
    spans = unseen.join(good, "pattern").groupBy("_row", "start", "end").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
    return written(spans.groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).cast(_SPANS).alias("_extra")), "discovered-spans")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _with_spans(docs: DataFrame, *kept: Column) -> DataFrame:
    """The columns ``kept`` with _base and _all: spans by format, and these with the discovered ones."""
    scanned = _scanned(docs, *kept)
    every = F.concat("_base", F.coalesce("_extra", F.array().cast(_SPANS)))
    by_kind = F.concat(*(F.array_sort(_of_kind(every, kind)) for kind in KINDS))
    return scanned.drop("_places").join(_discovered(scanned), "_row", "left").withColumn("_all", by_kind).drop("_row", "_extra")


def _joined(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): what was found, as spans ``kind:start:end`` in code points.

    Returns doc_id; n_email, n_ip, n_card and n_phone, counts by format; base_sha256, the digest of the
    spans found by format; and spans, these and the discovered ones. A null text counts as empty.
    """
    counts = [F.size(_of_kind(F.col("_base"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return _with_spans(docs, F.col("doc_id").cast("long").alias("doc_id")).select(
        "doc_id", *counts, F.sha2(_joined("_base"), 256).alias("base_sha256"), _joined("_all").alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, each span in ``text`` replaced by its kind, as in <EMAIL>.

    Of spans that overlap, the first names the kind. Null texts stay null.
    """
    row = _with_spans(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"))
    text = F.col("_doc.text")

    def mask(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    in_order = F.array_sort(F.transform("_all", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(in_order, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), mask,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    clean = F.when(F.size("_all") > 0, masked).otherwise(text)
    return row.select(*(clean.alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns))
