"""Conversations formatted for training by a template, and read back from the formatted text.

The template marks every turn with control strings and puts what the assistant
says into generation blocks, whose spans are the loss mask. A text that holds a
control string itself gets a backslash after the string's first character, one
more if some are there already; reading takes one away.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.templates import compile_template

#: Strings with a meaning of their own to a model or to :func:`read_turns`.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "[TURN]", "[TEXT]", "[/TURN]")
TEMPLATE = """
{%- for turn in turns -%}
  {%- if turn.role == 'assistant' -%}
    {%- generation -%} {{ turn.text | escape }} {%- endgeneration -%} {{ '</s>' }}
  {%- elif turn.role == 'user' -%}
    {{ '[INST] ' ~ (turn.text | escape) ~ ' [/INST]' }}
  {%- else -%}
    {{ '[TURN]' ~ (turn.role | escape) ~ '[TEXT]' ~ (turn.text | escape) ~ '[/TURN]' }}
  {%- endif -%}
{%- endfor -%}
"""
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_REST})")
_GUARDED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[TURN\](.*?)\[TEXT\](.*?)\[/TURN\]|(.*?)</s>", re.S)
FORMATTED = "conv_id {}, n_turns long, formatted string, loss array<struct<start: long, stop: long>>"


def escape(text: str | None) -> str:
    return _PLAIN.sub(r"\1\\\2", text or "")


def unescape(text: str) -> str:
    return _GUARDED.sub(r"\1\2", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a text that :data:`TEMPLATE` formatted."""
    turns = []
    for turn in _TURN.finditer(formatted):
        user, role, other, assistant = turn.groups()
        if role is not None:
            turns.append((unescape(role), unescape(other)))
        else:
            turns.append(("user", unescape(user)) if user is not None else ("assistant", unescape(assistant)))
    return turns


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One formatted text for each ``conv_id``, with its number of turns and its loss mask (spans in code points).

    Turns follow each other by ``turn``, then role and text; null comes first,
    and repeated rows are turns of their own. A null role or text is an empty
    one, a null ``conv_id`` a conversation of its own. An empty table has no
    conversations. Other columns are left out. A formatted conversation is one
    value, so a task holds a whole conversation at a time.
    """
    render = compile_template(template, {"escape": escape})
    names = ("turn", "role", "text")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*names))).alias("turns"))

    def write(batches):
        for batch in batches:
            rows = batch.to_pylist()
            done = [render({"turns": row["turns"]}) for row in rows]
            loss = [[{"start": a, "stop": b} for a, b in spans] for _, spans in done]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"], pa.array([len(row["turns"]) for row in rows], pa.int64()), pa.array([text for text, _ in done], pa.string()),
                    pa.array(loss, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                ],
                ["conv_id", "n_turns", "formatted", "loss"],
            )

    return grouped.mapInArrow(write, FORMATTED.format(turns.schema["conv_id"].dataType.simpleString()))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted texts hold: digests of their turns and of the text under the loss mask."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches):
        for batch in batches:
            out = []
            for text, loss in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist(), strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[span["start"] : span["stop"]]) for span in loss)
                out.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), digest(learned), len(text)))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *map(pa.array, columns, kinds)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    shape = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(read, shape)
