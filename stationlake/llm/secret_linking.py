"""Finding credentials in texts, including those split over several parts.

Strong patterns are reported wherever they occur: assignments to names such
as ``password``, access identifiers, and long hexadecimal strings. Weak parts
(random-looking strings, login names, service addresses) are common in clean
text. They are joined with the parts of other roles that at most ``SCOPE``
characters separate, from the end of one to the start of the next, and
reported only where complementary parts co-occur: a random string needs an
identifier, a login name needs a secret, and an address needs both. The
report names the parts that belong together.

Only expressions, windows and joins are used. Offsets count code points. A null text
is empty and has no spans. Repeated rows get one result each. Extra columns
are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storing import stored
from stationlake.sources.tables import read_table

SCOPE = 200
BLOCK = 256  # characters; parts meet in the blocks of text that they reach


@dataclass(frozen=True)
class Part:
    """A pattern for one kind of credential part.

    ``role`` is identifier, secret or endpoint. A match counts only if its
    first group, if there is one, has ``value_length`` characters or more.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    value_length: int = 0


PARTS = (
    Part("assign", "secret",
         r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         strong=True, value_length=12),
    Part("access", "identifier", r"AKIA[A-Z0-9]{14,}", strong=True),
    Part("hex", "secret", r"[0-9a-f]{16,}", strong=True),
    # Upper case, lower case and digits mixed in one long run.
    Part("random", "secret",
         r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}={0,2}"),
    Part("login", "identifier",
         r"""(?i:\b(?:user(?:name)?|login|client_?id|account))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""),
    Part("address", "endpoint", r"(?i:\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|ssh)://)[^\s\"'<>]{4,}"),
)


def _matches(text: Column, number: int, part: Part) -> Column:
    """Matches of one part with the text before each: ``kind_no``, ``at``, ``gap``, ``found``."""
    pattern = F.lit(part.pattern)
    nothing = F.array().cast("array<struct<kind_no:int,at:int,gap:int,found:string>>")
    gaps = F.transform(F.split(text, part.pattern, -1), F.length)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    listed = F.transform(
        F.arrays_zip(gaps.alias("gap"), found.alias("found")),
        lambda m, i: F.struct(
            F.lit(number).alias("kind_no"), i.alias("at"), m["gap"].alias("gap"), m["found"].alias("found")),
    )
    # There is one gap more than there are matches.
    return F.when(text.rlike(part.pattern), F.filter(listed, lambda m: m["found"].isNotNull())).otherwise(nothing)


def _located(documents: DataFrame, parts: tuple[Part, ...]) -> DataFrame:
    """All parts of each distinct document, strong or weak, with their places.

    A document without any has a row with null kind.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (
        documents.select(
            "doc_id", F.xxhash64("doc_id", "text").alias("key"),
            F.flatten(F.array(*[_matches(text, n, p) for n, p in enumerate(parts)])).alias("matches"),
        )
        .groupBy("doc_id", "key").agg(F.count("*").alias("copies"), F.first("matches").alias("matches"))
    )
    document = ["doc_id", "key"]
    so_far = Window.partitionBy(*document, "kind_no").orderBy("at")
    table = F.array(*[
        F.struct(F.lit(p.kind).alias("kind"), F.lit(p.role).alias("role"), F.lit(p.strong).alias("strong"))
        for p in parts
    ])
    valued = F.lit(True)
    for n, p in enumerate(parts):
        if p.value_length:
            value = F.regexp_extract("found", p.pattern, 1)
            valued = valued & ((F.col("kind_no") != n) | (F.length(value) >= p.value_length))
    return (
        found.select(*document, "copies", F.explode_outer("matches").alias("m"))
        .select(*document, "copies", "m.*")
        .withColumn("end", F.sum(F.col("gap") + F.length("found")).over(so_far))
        .withColumn("start", F.col("end") - F.length("found"))
        .withColumn("part", F.get(table, F.col("kind_no")))
        # A match with too short a value counts for nothing, but its document keeps a row.
        .select(*document, "copies",
                *[F.when(valued, F.col(c)).alias(c.split(".")[-1])
                  for c in ("kind_no", "part.kind", "part.role", "part.strong", "start", "end")])
    )

def _linked(located: DataFrame, scope: int) -> DataFrame:
    """``located`` with ``mates``, the parts of other roles within ``scope`` characters of each part."""
    part = F.struct("start", "kind_no", "end", "kind", "role", "strong")

    def block(at: Column) -> Column:
        return F.floor(at / BLOCK)

    known = located.where("kind IS NOT NULL").select("doc_id", "key", "copies", part.alias("part"))
    # The later part of a pair is looked for in the one block where it starts, so a pair is found once.
    one = known.withColumn("block", F.explode(F.sequence(block(F.col("part.start")), block(F.col("part.end") + scope)))).alias("one")
    two = known.withColumn("block", block(F.col("part.start"))).alias("two")
    first, second = F.col("one.part"), F.col("two.part")
    # A weak part inside a strong span is that span's own text.
    own = (first["end"] >= second["end"]) & first["strong"] & ~second["strong"]
    pairs = one.join(
        two,
        (F.col("one.key") == F.col("two.key")) & (F.col("one.block") == F.col("two.block"))
        & F.col("one.doc_id").eqNullSafe(F.col("two.doc_id"))
        & (first < second) & (first["role"] != second["role"]) & (second["start"] <= first["end"] + scope) & ~own,
    )
    document = [F.col(f"one.{c}") for c in ("doc_id", "key", "copies")]
    return (
        located.select("doc_id", "key", "copies", part.alias("part"), F.lit(None).cast(known.schema["part"].dataType).alias("mate"))
        .unionByName(pairs.select(*document, first.alias("part"), second.alias("mate")))
        .unionByName(pairs.select(*document, second.alias("part"), first.alias("mate")))
        .groupBy("doc_id", "key", "copies", "part").agg(F.collect_list("mate").alias("mates"))
        .select("doc_id", "key", "copies", "part.*", "mates")
    )


def credential_spans(documents: DataFrame, parts: tuple[Part, ...] = PARTS, scope: int = SCOPE) -> DataFrame:
    """Reported spans of each distinct document.

    One row per span with ``doc_id``, ``key``, ``copies`` (rows alike in id
    and text), ``kind_no``, ``kind``, ``role``, ``strong``, ``start``, ``end``
    and ``mates``, the parts of other roles that belong to it; a document
    without any has one row with null kind.
    """
    # Parts are few beside the texts, which are searched only once.
    linked = _linked(stored(_located(documents, parts), "credential-parts"), scope)
    before = Window.partitionBy("doc_id", "key").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    has = {role: F.array_contains(F.col("mates.role"), role) for role in ("identifier", "secret")}
    # A weak part inside a strong span is that span's own text.
    inside = F.coalesce(F.max(F.when(F.col("strong"), F.col("end"))).over(before), F.lit(0)) >= F.col("end")
    complete = (
        F.when(F.col("role") == "secret", has["identifier"])
        .when(F.col("role") == "identifier", has["secret"])
        .otherwise(has["identifier"] & has["secret"])
    )
    judged = linked.withColumn("reported", F.col("strong") | (complete & ~inside))
    # Documents whose spans all fall away keep a row without a kind.
    return judged.select(
        "doc_id", "key", "copies",
        *[F.when(F.col("reported"), F.col(c)).alias(c) for c in ("kind_no", "kind", "role", "strong", "start", "end", "mates")],
    )


def _joined(condition: Column) -> Column:
    """Spans that meet ``condition`` as ``kind:start:end``, by start and then by kind."""
    span = F.struct("start", "kind_no", F.concat_ws(":", "kind", "start", "end").alias("text"))
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.when(condition, span))), lambda s: s["text"]), ",")


def _links() -> Column:
    """Pairs of parts that belong together: secrets with identifiers, and endpoints with both."""
    name = lambda part: F.concat_ws(":", part["kind"], part["start"], part["end"])
    part = {c: F.col(c) for c in ("kind", "start", "end")}
    wanted = F.filter("mates", lambda m: (m["role"] == "identifier") | ((F.col("role") == "endpoint") & (m["role"] == "secret")))
    pairs = F.transform(wanted, lambda m: F.struct(F.col("start").alias("at"), m.alias("mate"), F.concat_ws("+", name(part), name(m)).alias("text")))
    listed = F.flatten(F.collect_list(F.when(F.col("role") != "identifier", pairs)))
    return F.array_join(F.transform(F.sort_array(listed), lambda p: p["text"]), ",")


def secret_report(documents: DataFrame, parts: tuple[Part, ...] = PARTS, scope: int = SCOPE) -> DataFrame:
    """Per document: matches of each strong kind, a digest of them, all reported spans, and ``links`` between parts."""
    counts = [
        F.count_if(F.col("kind") == p.kind).alias(f"n_{p.kind}") for p in parts if p.strong
    ]
    return (
        credential_spans(documents, parts, scope)
        .groupBy("doc_id", "key", "copies")
        .agg(*counts, F.sha2(_joined(F.col("strong")), 256).alias("base_sha256"), _joined(F.col("kind").isNotNull()).alias("spans"),
             _links().alias("links"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .drop("key", "copies", "copy")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every row of ``documents``."""
    return secret_report(read_table(spark, root, "documents"))
