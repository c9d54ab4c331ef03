"""Secret scanning that links the parts of a credential.

Three kinds of span are always reported: ``assign`` (a value assigned to a name such as
``password``), ``access`` (a cloud access identifier) and ``hex`` (a long lower-case hexadecimal
run).  Two weak kinds, ``opaque`` (a token of mixed letters and digits) and ``endpoint`` (a
service address), mean little alone.  They are reported only when an interval join inside the
document finds a complementary part within ``scope`` code points: an opaque token next to an
access identifier, an endpoint next to an access identifier or a secret.

Each document is one row from start to end and all work is done by SQL functions, so nothing is
shuffled and a document with many spans is nobody else's burden.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.tables import read_table

SCOPE = 200

# kind -> (literals of which a text must hold one, cheap test, pattern, what a whole match must satisfy)
ASSIGN = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
BASE = {
    "assign": ((":", "="), r"""(?i:word|passwd|secret|token|key)["']?\x20*[:=]""",
               ASSIGN + r"[A-Za-z0-9+/_.=-]+", "^" + ASSIGN + r"[A-Za-z0-9+/_.=-]{6,}$"),
    "access": (("AKIA",), r"AKIA[A-Z0-9]{16}", r"AKIA[A-Z0-9]+", r"^.{20,}$"),
    "hex": ((), r"[0-9a-f]{24}", r"[0-9a-f]{24,}+", r"^.{24,}$"),
}
# An opaque token counts only beside an access identifier, hence the same literal.
WEAK = {
    "opaque": (("AKIA",), r"[A-Za-z0-9+/]{32}",
               r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[0-9a-z+/]*+[A-Z])[A-Za-z0-9+/]{32,}+", r"^.+$"),
    "endpoint": (("://",), r"://[A-Za-z0-9]",
                 r"(?i:https?|jdbc:\w{1,20}|s3|postgres|mysql)://[A-Za-z0-9._~:/@-]++", r"^.+$"),
}
SPAN = "array<struct<start:bigint,end:bigint,kind:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _chunked(values: Column) -> Column:
    """An array in chunks of about the square root of its size, some empty ones last."""
    return _bound(values, lambda all_: _bound(
        F.greatest(F.ceil(F.sqrt(F.size(all_))), F.lit(1)).cast("int"), lambda size: F.transform(
            F.sequence(F.lit(0), size - 1), lambda k: F.slice(all_, k * size + 1, size))))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of numbers under ``join``, whose first argument is null at the start.

    An array grows by copying, so totals are made in chunks and then raised by what came before each chunk.
    """
    last = lambda array: F.get(array, F.size(array) - 1)
    totals = lambda array: F.aggregate(array, F.array().cast("array<bigint>"),
                                       lambda acc, x: F.concat(acc, F.array(join(last(acc), x))))
    return _bound(F.transform(_chunked(values), totals), lambda chunks: _bound(
        totals(F.transform(chunks, last)), lambda before: F.flatten(F.transform(
            chunks, lambda chunk, k: F.transform(chunk, lambda x: join(F.get(before, k - 1), x))))))


def _sum(before: Column, x: Column) -> Column:
    return F.coalesce(before, F.lit(0).cast("bigint")) + x


def _spans(text: Column, kind: str, literals: tuple, test: str, pattern: str, whole: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, kind), in code points, end exclusive.

    The text is read as gaps, each followed by a match or by the end of the text, so that the
    lengths add up to positions.
    """
    pairs = f"(?s)(.*?)(?:({pattern})|\\z)"
    gaps = F.regexp_extract_all(text, F.lit(pairs), F.lit(1))
    hits = F.regexp_extract_all(text, F.lit(pairs), F.lit(2))
    lengths = lambda hits: F.zip_with(gaps, hits, lambda gap, hit: (F.length(gap) + F.length(hit)).cast("bigint"))
    span = lambda hit, end: F.when(hit.rlike(whole), F.struct(
        (end - F.length(hit)).alias("start"), end.alias("end"), F.lit(kind).alias("kind")))
    found = _bound(hits, lambda hits: F.filter(F.zip_with(hits, _running(lengths(hits), _sum), span), F.isnotnull))
    possible = text.rlike(test)
    if literals:
        possible = reduce(or_, [text.contains(x) for x in literals]) & possible
    return F.when(possible, found).otherwise(F.array()).cast(SPAN)


def _beside(weak: Column, others: Column, scope: int, near: bool = True) -> Column:
    """The weak spans with (or without) another span at most ``scope`` code points away; -1 asks for an overlap.

    One sweep over all spans by start: the furthest end of the others so far and the next start among them decide.
    """
    tagged = lambda spans, is_weak: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), F.lit(is_weak).alias("weak")))
    held = lambda spans, end: F.transform(spans, lambda s: F.when(~s["weak"], s[end]))

    def swept(spans: Column) -> Column:
        reach = _running(held(spans, "end"), F.greatest)
        following = F.reverse(_running(F.reverse(held(spans, "start")), F.least))
        sides = F.zip_with(reach, following, lambda r, f: F.struct(r.alias("reach"), f.alias("next")))
        close = lambda s, side: (F.coalesce(side["reach"] >= s["start"] - scope, F.lit(False))
                                 | F.coalesce(side["next"] <= s["end"] + scope, F.lit(False)))
        return F.filter(F.zip_with(spans, sides, lambda s, side: F.when(
            s["weak"] & (close(s, side) == near),
            F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))), F.isnotnull)

    return _bound(F.sort_array(F.concat(tagged(weak, True), tagged(others, False))), swept).cast(SPAN)


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Add ``base_spans`` and ``linked_spans``, both sorted by start and then by kind as listed above.

    A null or empty text has no spans.  Rows are neither dropped nor merged, whatever repeats.
    """
    whole, none = F.coalesce(F.col(text), F.lit("")), F.array().cast(SPAN)
    found = docs.withColumns({f"__{kind}": _spans(whole, kind, *how) for kind, how in (BASE | WEAK).items()})
    found = found.withColumn("base_spans", _ordered(F.concat(*[F.col(f"__{kind}") for kind in BASE])))

    def linked(kind: str, parts: Column) -> Column:
        """Spans of a weak kind that overlap no base span and lie near one of ``parts``."""
        clear = _beside(F.col(f"__{kind}"), F.col("base_spans"), -1, near=False)
        return F.when((F.size(f"__{kind}") > 0) & (F.size(parts) > 0), _beside(clear, parts, scope)).otherwise(none)

    found = found.withColumn("__opaque", linked("opaque", F.col("__access")))
    found = found.withColumn("__endpoint", linked("endpoint", F.concat("base_spans", "__opaque")))
    return (found.withColumn("linked_spans", _ordered(F.concat("__opaque", "__endpoint")))
            .drop(*[f"__{kind}" for kind in BASE | WEAK]))


def _ordered(spans: Column) -> Column:
    """By start, ties in the order assign, access, hex, opaque, endpoint."""
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(BASE | WEAK) for x in (kind, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                               s["kind"].alias("kind")))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with every reported span of ``text`` replaced by ``mark``.

    Overlapping spans become one mark.  A text without spans, and a null text, stay as they are.  Columns may have any name.
    """
    # The row travels as one column, so that none of its names meets those of the scan.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    found = find_secrets(docs.select(row, "text")).withColumn("__all", _ordered(F.concat("base_spans", "linked_spans")))
    text = F.col("text")
    piece = lambda whole, start, end: F.substr(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def joined(spans: Column) -> Column:
        """The text before each mark, cut from one stretch of text per chunk of marks, then the rest of the text."""
        ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
        gaps = F.filter(_bound(ends, lambda ends: F.transform(spans, lambda s, i: F.struct(
            F.coalesce(F.get(ends, i - 1), F.lit(0).cast("bigint")).alias("start"), s["start"].alias("end")))),
            lambda gap: gap["start"] <= gap["end"])
        cut = lambda chunk: _bound(piece(text, chunk[0]["start"], F.get(chunk, F.size(chunk) - 1)["end"]), lambda part: F.transform(
            chunk, lambda gap: piece(part, gap["start"] - chunk[0]["start"], gap["end"] - chunk[0]["start"])))
        before = F.flatten(F.transform(F.filter(_chunked(gaps), lambda chunk: F.size(chunk) > 0), cut))
        rest = piece(text, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return F.array_join(F.concat(before, F.array(rest)), mark)

    clean = joined(F.col("__all"))
    redacted = F.when(F.size("__all") > 0, clean).otherwise(text)
    out = found.select("__row", redacted.alias("text"))
    made = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return out.select(*[made.get(c, F.col("__row")[c].alias(c)) for c in docs.columns])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the base spans and all spans as text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(_written(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        _written(_ordered(F.concat("base_spans", "linked_spans"))).alias("spans"))
