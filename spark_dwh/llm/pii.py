"""Personal data: patterned entities, and the terms that disclose them.

Emails, addresses, card and phone numbers are found by pattern; they are the protected
entities.  A term gives one away if seeing the term makes the entity likely: the corpus says
how often both occur together, how often the term occurs at all, and so how many bits about
the entity the term carries.  Terms above the thresholds are marked wherever they occur.
Copies repeat each other's terms, so support counts documents that also differ away from the
entity: a signature in unrelated letters counts once per letter, near copies of a letter once.

Everything is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_dwh.llm.components import connected_components
from spark_dwh.llm.quality_rules import let, split_words, window_hashes
from spark_dwh.llm.tables import stored

#: Kind -> pattern.  Possessive repeats keep the time linear; \G lets a match follow another.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = [*PATTERNS, "term"]
NO_SPANS = "cast(array() as array<struct<start:int,end:int,kind:int,value:string>>)"
TERM = r"\p{L}{4,}+"
BANDS, ROWS = 6, 3  # copies agree in all minimum hashes of some band; 99% of pairs that share 80% of their windows do


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).isin(0, 1, 2)
                        | ((F.length(F.ltrim(part, F.lit("0"))) == 3) & (F.ltrim(part, F.lit("0")) <= "255")))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def located(text: Column, pattern: Column, kind: str) -> Column:
    """Matches of ``pattern`` as (start, end, kind, value); the text between matches gives their places."""
    empty = F.expr(NO_SPANS)

    def place(found: Column) -> Column:
        between = F.transform(F.split(text, pattern), lambda part: F.length(part))
        return F.when(F.size(found) == 0, empty).otherwise(let(between, lambda gaps: F.aggregate(
            found, F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), empty.alias("spans")),
            lambda done, value: F.struct(
                (done["at"] + F.get(gaps, done["i"]) + F.length(value)).alias("at"), (done["i"] + 1).alias("i"),
                F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + F.get(gaps, done["i"])).alias("start"),
                    (done["at"] + F.get(gaps, done["i"]) + F.length(value)).alias("end"),
                    F.lit(KINDS.index(kind)).alias("kind"), value.alias("value")))).alias("spans")),
            lambda done: done["spans"])))
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def valid_spans(text: Column, kind: str) -> Column:
    found = F.filter(located(text, F.lit(PATTERNS[kind]), kind), lambda span: _valid(kind, span["value"]))
    return F.when(F.contains(text, F.lit(SIGNS[kind])), found).otherwise(F.expr(NO_SPANS))


def base_spans(text: Column) -> Column:
    """All valid entities in a text, by start, then kind."""
    return F.sort_array(F.concat(*[valid_spans(text, kind) for kind in PATTERNS]))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _bands(text: Column, entity: Column, reach: int) -> Column:
    """Hashes of the text away from an entity: without its line and ``reach`` characters on both sides.

    If that leaves no three words, the line may count as well, and then the whole text.
    """
    start = F.instr(text, entity) - 1
    line = start - F.length(F.substring_index(F.substring(text, F.lit(1), start), "\n", -1))
    after = F.substring(text, start + F.length(entity) + 1, F.length(text))
    rest = F.length(F.substring_index(after, "\n", 1))

    def windows(before: Column, skipped: Column) -> Column:
        words = split_words(F.concat_ws("\n", F.substring(text, F.lit(1), before), F.substring(after, skipped + 1, F.length(text))))
        return let(let(words, window_hashes), lambda found: F.when(F.size(found) > 0, found))
    near = F.greatest(start - reach, F.lit(0))
    chosen = F.coalesce(windows(F.least(line, near), F.greatest(rest, F.lit(reach))), windows(near, F.lit(reach)),
                        F.array(F.xxhash64(text)))
    return let(chosen, lambda found: F.array(*[F.xxhash64(F.lit(band), *[
        F.array_min(F.transform(found, lambda h, k=band * ROWS + row: F.xxhash64(h, F.lit(k)))) for row in range(ROWS)])
        for band in range(BANDS)]))


def disclosing_terms(docs: DataFrame, support: int, percent: int, bits: float, reach: int) -> DataFrame:
    """Terms (term) that reveal one entity.

    Such a term stands anywhere in at least ``support`` different documents with the entity, which
    with their copies are at least ``percent`` of the documents that hold the term, and it carries
    at least ``bits`` about the entity.  Documents that are alike except for the entity's line and
    ``reach`` characters around it are copies.

    Only entities that can reach these limits are followed, so few documents' terms are counted.
    """
    total = docs.count()
    found = docs.select(F.xxhash64("text").alias("hash"), base_spans(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    found = stored(found.select("hash", F.explode(F.array_distinct("spans.value")).alias("entity")), "entities")
    entities = stored(found.groupBy("entity").agg(F.count("*").alias("entity_documents"), F.countDistinct("hash").alias("texts"))
                      .where((F.col("texts") >= support) & (F.log2(total / F.col("entity_documents")) >= bits)), "likely")
    none = entities.select(F.col("entity").alias("term")).limit(0)
    if entities.isEmpty():
        return none
    holders = stored(found.join(entities, "entity").select("hash", "entity").distinct(), "holders")
    texts = docs.withColumn("hash", F.xxhash64("text"))
    bands = stored(texts.join(holders, "hash").select("hash", "entity", F.transform(
        _bands(F.col("text"), F.col("entity"), reach), lambda h: F.xxhash64("entity", h)).alias("bands")).distinct(), "bands")
    groups = connected_components(bands.select(F.col("bands")[0].alias("a"), F.explode(F.slice("bands", 2, BANDS)).alias("b")))
    families = stored(bands.join(groups, F.col("bands")[0] == F.col("node")).select("hash", "entity", F.col("component").alias("family")), "families")
    different = families.groupBy("entity").agg(F.countDistinct("family").alias("n")).where(F.col("n") >= support)
    families = stored(families.join(different, "entity", "left_semi"), "supported")
    pairs = stored(texts.join(families, "hash").select("entity", "family", F.explode(_terms(F.col("text"))).alias("term"))
                   .groupBy("entity", "term").agg(F.countDistinct("family").alias("families"), F.count("*").alias("together"))
                   .where(F.col("families") >= support), "pairs")
    if pairs.isEmpty():
        return none
    held = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    information = F.log2(F.col("together") / F.col("documents") * total / F.col("entity_documents"))
    return stored(pairs.join(held, "term").join(entities, "entity")
                  .where((100 * F.col("together") >= percent * F.col("documents")) & (information >= bits))
                  .select("term").distinct(), "terms")


def with_spans(docs: DataFrame, support: int = 5, percent: int = 50, bits: float = 6.0, reach: int = 60) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``spans``: start, end (code points, end exclusive), kind and value.

    Kinds are numbered as in KINDS.  Spans of different kinds may overlap; they are sorted by
    start, then kind.  A null or empty text has none; an input column named spans is replaced;
    equal rows get equal spans.  Text is shuffled only if very many documents hold
    disclosing terms.
    """
    docs = docs.drop("spans")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = base_spans(F.coalesce("text", F.lit("")))
    terms = disclosing_terms(texts, support, percent, bits, reach)
    if terms.isEmpty():
        return docs.withColumn("spans", spans)
    held = stored(texts.select("doc_id", F.xxhash64("text").alias("_hash"), F.explode(_terms(F.col("text"))).alias("term"))
                  .join(terms, "term").groupBy(F.col("doc_id").alias("_id"), "_hash")
                  .agg(F.collect_set("term").alias("_terms")), "held")
    joined = docs.alias("d").join(held.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h._id"))
                                  & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("h._hash")), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("h._terms", "|"), F.lit(r")(?!\p{L})"))
    found = F.when(F.col("h._terms").isNull(), F.expr(NO_SPANS)).otherwise(located(F.col("text"), pattern, "term"))
    return joined.select("d.*", F.sort_array(F.concat(spans, found)).alias("spans"))


def sanitise(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in [email]; overlapping spans become one."""
    kinds = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def replace(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, F.concat(
            done["out"], F.substring("text", done["at"] + 1, span["start"] - done["at"]), F.get(kinds, span["kind"]))
        ).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace, lambda done: F.concat(
        done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    return with_spans(docs, **limits).withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).select(
        *[c for c in docs.columns if c != "spans"])
