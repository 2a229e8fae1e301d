"""Chat formatting through a template that is treated as a black box.

A template is any function from a list of (role, text) turns to one string. Where a turn stands in the
output is found by rendering one turn more at a time and comparing consecutive outputs: what is new is
the turn's span. Its text is found by rendering the turn with two one-character texts, which differ
from the place where the text begins, and with none, which gives the length of what surrounds it. If an
output doesn't begin with the one before, the template rewrites history, and the row says so; spans of
turns before the rewrite then hold for the output up to their own turn.

A template may look at all turns, so a conversation is rendered whole, each turn behind its real earlier
ones, which takes time that grows with the square of its length. Templates declared `turn_by_turn` are spared
this: their conversations are rendered in blocks of BLOCK_TURNS turns, counted in their order whatever their
numbers, and spread over tasks. Blocks after the first are rendered behind a fixed opening turn, of which only
the new part is kept.

Turns are ordered by number, then role and text; null numbers come first, and null roles and texts are
empty. Repeated rows are repeated turns. Rows with a null conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import hint_small, stored
from marketlens.operators.ranking import global_rank

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

BLOCK_TURNS = 16
OPENING = [("user", "")]
MARKED_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)
FORMATTED = """conv_id long, block long, formatted string,
    spans array<struct<start: int, text_start: int, text_end: int, end: int, loss: boolean>>, rewritten boolean"""
SPANS = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "text_start", "text_end", "end")] + [("loss", pa.bool_())]))
DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def escape(text: str) -> str:
    """`text` with a backslash before each character that control strings begin with or that ends a role."""
    return re.sub(r"[\\#<:]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def turn_by_turn(template: Template) -> Template:
    """Declares that a turn's markup in `template` may depend on whether it comes first, but not on other turns."""
    template.turn_by_turn = True
    return template


@turn_by_turn
def marked_turns(turns: list[Turn]) -> str:
    """The template `### role: text</turn>` with one turn a line."""
    return "".join(f"### {escape(role)}: {escape(text)}</turn>\n" for role, text in turns)


def render(turns: list[Turn], template: Template, before: list[Turn], learn_from: str = "assistant") -> tuple[str, list[dict], bool]:
    """New output of `turns` behind `before`, the spans in it, and whether the template rewrote history."""
    shown = list(before)
    opening = output = template(shown) if shown else ""
    spans, rewritten = [], False
    for role, text in turns:
        probes = [template([*shown, (role, x)]) for x in ("", "0", "1")]
        shown.append((role, text))
        longer = template(shown)
        rewritten |= not longer.startswith(output)
        start = len(os.path.commonprefix([output, longer]))
        text_start = len(os.path.commonprefix(probes[1:]))
        spans.append({"start": start, "text_start": text_start, "text_end": text_start + len(longer) - len(probes[0]), "end": len(longer), "loss": role == learn_from})
        output = longer
    skip = len(os.path.commonprefix([opening, output]))
    moved = [{k: v if k == "loss" else v - skip for k, v in span.items()} for span in spans]
    return output[skip:], moved, rewritten


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """`conv_id`, `block`, `formatted`, `spans` in characters of `formatted`, and `rewritten`, a row per block.

    There is one block a conversation unless the template is declared `turn_by_turn`. Reads the columns conv_id, turn, role and text. The loss mask covers the texts of the spans that have `loss`.
    """

    def format_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [[(x["role"], x["text"]) for x in row] for row in batch["turns"].to_pylist()]
            first = [block == 0 for block in batch["block"].to_pylist()]
            rows = [render(x, template, [] if is_first else OPENING) for x, is_first in zip(turns, first, strict=True)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), (pa.string(), SPANS, pa.bool_()), strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["block"], *columns], ["conv_id", "block", "formatted", "spans", "rewritten"])

    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *said)
    in_blocks = lambda rows, block: rows.groupBy("conv_id", block.cast("long").alias("block")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    if getattr(template, "turn_by_turn", False):
        # most conversations are one block; only the turns of longer ones have to be numbered
        long = stored(turns.groupBy(F.col("conv_id").alias("long_id")).count().where(F.col("count") > BLOCK_TURNS).select("long_id"))
        if count := long.count():
            in_long = lambda how: turns.join(hint_small(long, count), F.col("conv_id").eqNullSafe(F.col("long_id")), how)
            order = [F.col("turn"), F.col("role"), F.col("text"), F.col("row")]  # the row number spreads repeated turns
            placed = global_rank(in_long("left_semi").withColumn("row", F.monotonically_increasing_id()), order, "place", None, group="conv_id")
            blocks = in_blocks(in_long("left_anti"), F.lit(0)).union(in_blocks(placed, F.floor((F.col("place") - 1) / BLOCK_TURNS)))
            return blocks.mapInArrow(format_blocks, FORMATTED)
    return in_blocks(turns, F.lit(0)).mapInArrow(format_blocks, FORMATTED)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that `marked_turns` has put into a string."""
    return [(unescape(role), unescape(text)) for role, text in MARKED_TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation's turns and loss texts, read back from output of `marked_turns`.

    The turns are hashed one after another in order, so a long conversation takes time but no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, blocks in groupby(rows, lambda row: row["conv_id"]):
            turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            for block in blocks:
                text = block["formatted"]
                read = read_turns(text)
                learned = "".join(unescape(text[x["text_start"] : x["text_end"]]) for x in block["spans"] if x["loss"])
                turns.update("".join(f"{role}\n{said}\n" for role, said in read).encode())
                loss.update(learned.encode())
                counts = [a + b for a, b in zip(counts, (len(read), len(learned), len(text)), strict=True)]
            yield pa.RecordBatch.from_pylist([dict(zip(DIGESTS.names, (conv_id, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]), strict=True))], DIGESTS)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
