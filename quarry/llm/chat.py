r"""Chat formatting with Spark expressions only.

A conversation becomes one text. Adjacent turns of one role share a block,
and ``</turn>`` ends every turn::

    ### user: How are you?</turn>
    ### assistant: Fine.</turn>And you?</turn>

Texts may hold these marks themselves, so they are escaped: a backslash
becomes ``\b``, ``###`` becomes ``\h``, ``</turn>`` becomes ``\t``, and in a
role a colon becomes ``\c``. Escaped texts hold no mark and no other
backslash, which makes reading back exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import bind

HEAD, END = "### ", "</turn>"
# In this order for escaping, in reverse for reading back.
ESCAPES = [("\\", "\\b"), ("###", "\\h"), (END, "\\t")]
ROLE_ESCAPES = [*ESCAPES, (":", "\\c")]
TRAINED_ROLE = "assistant"


def _escape(text: Column, marks: list[tuple[str, str]]) -> Column:
    for mark, escaped in marks:
        text = F.replace(text, F.lit(mark), F.lit(escaped))
    return text


def _unescape(text: Column, marks: list[tuple[str, str]]) -> Column:
    for mark, escaped in reversed(marks):
        text = F.replace(text, F.lit(escaped), F.lit(mark))
    return text


def format_conversations(df: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``formatted`` and ``loss_spans``.

    ``df`` has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.
    Turns are sorted by ``turn``; those with the same number by role and text,
    and repeated rows are all kept. Null roles and texts count as empty, and
    turns with a null ``conv_id`` form one conversation. ``loss_spans`` are the
    ``(start, length)`` of the assistant's texts in characters, without their
    end marks. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", _escape(role, ROLE_ESCAPES).alias("role"), _escape(text, ESCAPES).alias("text"))
    collected = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    merged = collected.select("conv_id", _merge("_turns").alias("_blocks"))
    return merged.select("conv_id", bind(F.col("_blocks"), _write).alias("_out")).select("conv_id", "_out.*")


def _merge(turns: str) -> Column:
    """Blocks ``(role, texts)`` of adjacent turns with the same role."""
    block = "array<struct<role:string,texts:array<string>>>"

    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        longer = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"])
        return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(longer))).otherwise(F.concat(blocks, F.array(fresh))).cast(block)

    return F.aggregate(turns, F.array().cast(block), add)


def _write(blocks: Column) -> Column:
    """The text of all blocks, and where the assistant's texts lie in it."""
    head = lambda b: F.concat(F.lit(HEAD), b["role"], F.lit(": "))
    written = F.array_join(F.transform(blocks, lambda b: F.concat(head(b), F.array_join(b["texts"], END), F.lit(END))), "\n")
    span = "array<struct<start:bigint,length:bigint>>"

    def in_block(state: Column, b: Column) -> Column:
        first = state["at"] + F.length(head(b))
        after = F.aggregate(b["texts"], F.struct(first.alias("at"), state["spans"].alias("spans")), lambda s, text: in_text(s, text, b["role"]))
        return F.struct((after["at"] + 1).alias("at"), after["spans"].alias("spans"))

    def in_text(state: Column, text: Column, role: Column) -> Column:
        length = F.length(text).cast("bigint")
        here = F.array(F.struct(state["at"].alias("start"), length.alias("length")))
        spans = F.when(role == TRAINED_ROLE, F.concat(state["spans"], here)).otherwise(state["spans"]).cast(span)
        return F.struct((state["at"] + length + len(END)).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(span).alias("spans"))
    spans = F.aggregate(blocks, start, in_block, lambda state: state["spans"])
    return F.struct(written.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, as they were before escaping."""
    begins = f"^\n?{HEAD}"

    def read(parts: Column) -> Column:
        # A part that starts with a head opens a block; the role holds for the parts behind it.
        opened = F.transform(parts, lambda p: F.when(p.rlike(begins), F.regexp_extract(p, f"{begins}([^:]*): ", 1)))
        roles = F.aggregate(opened, F.array().cast("array<string>"), lambda seen, role: F.concat(seen, F.array(F.coalesce(role, F.try_element_at(seen, F.lit(-1))))))
        return bind(roles, lambda r: F.transform(parts, lambda p, i: F.struct(_unescape(F.get(r, i), ROLE_ESCAPES).alias("role"), _unescape(F.regexp_replace(p, f"{begins}[^:]*: ", ""), ESCAPES).alias("text"))))

    parts = F.split(formatted, END)
    return bind(parts, lambda p: read(F.slice(p, 1, F.size(p) - 1)))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substring(formatted, s["start"] + 1, s["length"]), ESCAPES)), "")
