"""Turn conversations into token ids with a loss mask, and read them back.

A turn is written as ``[INST]role[/INST]text</s>``.  The three control strings are
single reserved ids above the tokenizer's vocabulary, spliced between segments that
are encoded on their own, so no text can produce them.  Control strings that occur in
a role or text are escaped as well, so that the readable form can be cut up too: a
backslash goes after their first character, one more than there may be already.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tokens import encoder

OPEN, CLOSE, END = CONTROLS = ("[INST]", "[/INST]", "</s>")
LEARNED_ROLE = "assistant"

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([\[<])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([\[<])\\(\\*)(?={_TAILS})")


def escape(text: str) -> str:
    """The text with no control string in it."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row of token ids per conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns come in order of ``turn`` (null first), equal ones by role and
    text; repeated rows stay.  A null role or text is empty, rows with a null
    ``conv_id`` form one conversation.  Returns ``conv_id``, ``ids``, ``loss_mask``
    (1 for ids to learn from: the texts of the assistant, without control ids) and
    ``formatted``, the readable form.
    """
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path, plain=True)
        first = own.tokenizer.get_vocab_size()
        for batch in batches:
            rows = []
            for turns in batch["turns"].to_pylist():
                parts, marks, texts, at = [], {}, [], 0
                for turn in turns:
                    role, text = escape(turn["role"] or ""), escape(turn["text"] or "")
                    role_ids, text_ids = (np.frombuffer(own.encode(x), own.kind) for x in (role, text))
                    parts += [[first], role_ids, [first + 1], text_ids, [first + 2]]
                    begin = at + len(role_ids) + 2
                    at = begin + len(text_ids) + 1
                    if turn["role"] == LEARNED_ROLE:
                        marks[begin] = marks.get(begin, 0) + 1
                        marks[at - 1] = marks.get(at - 1, 0) - 1
                    texts += [OPEN, role, CLOSE, text, END]
                steps = np.zeros(at, np.int8)
                steps[list(marks)] = list(marks.values())
                rows.append((np.concatenate(parts).astype(np.int32), np.cumsum(steps, dtype=np.int8), "".join(texts)))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.int8())), pa.array([r[2] for r in rows], pa.string())],
                ["conv_id", "ids", "loss_mask", "formatted"])

    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return gathered.mapInArrow(assemble, "conv_id long, ids array<int>, loss_mask array<tinyint>, formatted string")


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """The turns of formatted conversations, from ``ids`` and ``loss_mask`` alone.

    Returns ``conv_id``, ``turns`` (role and text of each), ``learned``, all text under
    the loss mask, and ``formatted`` as it came.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path, plain=True)
        first = own.tokenizer.get_vocab_size()

        def texts(ids: np.ndarray, cuts: np.ndarray) -> list[str]:
            segments = [part.tolist() for part in np.split(ids, cuts)]
            return [unescape(t) for t in own.tokenizer.decode_batch(segments, skip_special_tokens=False)]

        for batch in batches:
            turns, learned = [], []
            for ids, mask in zip(batch["ids"], batch["loss_mask"]):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                control = np.flatnonzero(ids >= first)
                # Each segment but the first begins with the control id before it.
                plain = texts(ids[ids < first], control - np.arange(len(control)))
                turns.append([{"role": r, "text": t} for r, t in zip(plain[1::3], plain[2::3])])
                chosen = np.flatnonzero(mask)
                learned.append("".join(texts(ids[chosen], np.flatnonzero(np.diff(chosen) > 1) + 1)))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.string()), batch["formatted"]], ["conv_id", "turns", "learned", "formatted"])

    return formatted.mapInArrow(read, "conv_id long, turns array<struct<role: string, text: string>>, "
                                      "learned string, formatted string")


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, read them back and describe what was read.

    Digests are SHA-256: of role and text of all turns, each followed by a line feed,
    and of the text to learn from.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_conversations(format_conversations(turns, path), path).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
