"""Chat turns to training text: one marked-up string a conversation, with the parts that a model learns from.

A conversation's turns are collected as structs and sorted, neighbours of the same role become one
block, and the blocks are written out with Spark functions alone::

    <|im_start|>user<|im_sep|>first text<|im_next|>second text of the same role<|im_end|>

Every mark starts with ``<|``.  Texts and roles can't hold that once written: ``<|`` becomes ``<\\|``, and
``<`` with backslashes before a bar gets one more, so reading takes one away and nothing is lost.

The result is a list of segments instead of one string with offsets.  Joined, they are the training text; the
flagged ones are what the loss counts.  A trainer that tokenizes segment by segment needs no offsets, and
reading them back takes time in proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SEPARATE, NEXT, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _mark(text: Column) -> Column:
    return _segment(text, F.lit(False))


def merged_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, blocks): each conversation's turns in order, neighbours of one role together.

    A block has a ``role`` and its ``texts``.  Turns are ordered by ``turn`` (null first), then role and text, so repeated
    or tied rows have a fixed place and all stay.  A null role or text counts as empty; a null ``conv_id`` is one
    conversation.  A conversation becomes one row and has to fit in one.  Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    place = F.sequence(F.lit(0), F.size("turns") - 1)
    starts = F.filter(place, lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    begun = sorted_turns.select("conv_id", "turns", starts.alias("starts"))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns")))
    return begun.select("conv_id", F.zip_with("starts", ends, lambda start, end: F.struct(
        F.get("turns", start)["role"].alias("role"),
        F.transform(F.slice("turns", start + 1, end - start), lambda t: t["text"]).alias("texts"))).alias("blocks"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, segments): the training text of each conversation, cut where the loss starts or stops counting.

    Texts of the role ``assistant`` are flagged ``loss``; marks and all other texts aren't.  Rows are read
    as in ``merged_turns``.  An empty table gives an empty result.
    """
    def written(block: Column) -> Column:
        head = _mark(F.concat(F.lit(OPEN), escape(block["role"]), F.lit(SEPARATE)))
        last = F.size(block["texts"]) - 1
        texts = F.transform(block["texts"], lambda text, i: F.array(
            _segment(escape(text), block["role"] == LEARNED_ROLE),
            _mark(F.when(i == last, F.lit(CLOSE)).otherwise(F.lit(NEXT)))))
        return F.concat(F.array(head), F.flatten(texts))

    return merged_turns(turns).select("conv_id", F.flatten(F.transform("blocks", written)).alias("segments"))


def training_text(segments: Column | str) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """What the loss counts, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a training text was written from, as an array of structs."""
    def turns_of(block: Column) -> Column:
        parts = F.split(block, r"<\|im_(?:sep|next)\|>", -1)
        role = unescape(F.substring(F.get(parts, F.lit(0)), len(OPEN) + 1, 1 << 30))
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(text, r"<\|im_end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read the turns back from the text, and describe both by lengths and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_chars`` and ``loss_sha256`` what the
    loss counts; ``formatted_chars`` is the length of the training text.
    """
    formatted = format_conversations(turns).select("conv_id", training_text("segments").alias("text"),
                                                   learned_text("segments").alias("learned"))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.withColumn("turns", read_turns(F.col("text")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("text").cast("long").alias("formatted_chars")))
