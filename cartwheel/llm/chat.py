"""Conversations as training text, with the parts that the model is to learn marked.

Texts may hold the very strings that mark turns. They are escaped so that no
text can end its turn or start another, and can be read back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.template import compile_template

TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>{% endfor %}"
)
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Break up every `<|`, doubling backslashes so that `unescape` restores the text."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


def format_conversations(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render conversations (`conv_id`, `turn`, `role`, `text`) by a template, one output row per turn.

    Returns `conv_id`, `position` (from 0), `formatted` and `learned` (spans of
    `formatted` under generation tags, as code point offsets). The pieces of a
    conversation follow each other in one partition; joined in order they are
    its whole text, so a conversation of any length takes little memory.

    Turns are ordered by `turn`, ties by role and text; repeated rows are turns
    of their own. Null roles and texts count as empty. Rows with a null conv_id
    form one conversation. Other columns are not read. An empty table gives an
    empty result.
    """
    compile_template(template, FILTERS)  # a faulty template fails here, not in a task

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        turns = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))))
        out, size, position, previous, current = [], 0, 0, None, next(turns, None)
        while current:
            following = next(turns, None)
            position = position + 1 if previous and previous[0] == current[0] else 0
            made = render(
                {
                    "turn.role": current[1],
                    "turn.text": current[2],
                    "loop.first": position == 0,
                    "loop.last": following is None or following[0] != current[0],
                    "loop.index": position + 1,
                }
            )
            spans = [{"start": a, "end": b} for a, b in made.spans]
            out.append({"conv_id": current[0], "position": position, "formatted": "".join(made.parts), "learned": spans})
            size += made.length
            if size > 1 << 20 or following is None:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
            previous, current = current, following

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema(
        [("conv_id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(span))]
    )
    turns = rows.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, "conv_id long, position long, formatted string, learned array<struct<start: long, end: long>>")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest of each conversation as its formatted text tells it, to prove that nothing was lost.

    Takes the output of `format_conversations` for the standing template.
    Returns `conv_id`, `n_turns`, `turns_sha256` (role, newline, text, newline
    of each turn), `loss_chars` and `loss_sha256` (all learned text) and
    `formatted_chars`.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None

        def row() -> list[dict]:
            key, turns, told, chars, learned, length = state
            values = (key, turns, told.hexdigest(), chars, learned.hexdigest(), length)
            return [dict(zip(schema.names, values))]

        for batch in batches:
            out = []
            for key, position, text, spans in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if position == 0:
                    out += row() if state else []
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for found in TURN.finditer(text):
                    state[1] += 1
                    state[2].update("".join(f"{unescape(x)}\n" for x in found.groups()).encode())
                for span in spans:
                    said = unescape(text[span["start"] : span["end"]])
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            yield pa.RecordBatch.from_pylist(out, schema)
        yield pa.RecordBatch.from_pylist(row() if state else [], schema)

    kinds = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string"}
    kinds |= {"loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}
    schema = pa.schema([(k, pa.int64() if v == "long" else pa.string()) for k, v in kinds.items()])
    return formatted.mapInArrow(run, ", ".join(f"{k} {v}" for k, v in kinds.items()))
