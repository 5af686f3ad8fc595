"""Chat formatting through a template that is treated as a black box.

A template is any function from a list of (role, text) turns to one string. Rendering ever longer
prefixes of a conversation and comparing consecutive outputs shows where each turn landed; rendering
the turn once more with a probe as its text shows where the text begins and ends in that span. A
template whose output for a prefix is no prefix of the next output rewrites history, which is
reported, because no span can then be trusted.

Each conversation is rendered as one. The instruction template writes a turn alike whatever came
before it, so its output is made in parts of at most ``part_turns`` turn numbers: a very long
conversation is spread over tasks, and its parts joined are what the template gives for all turns.
Any other template sees the whole conversation at once, in time that grows with the square of its turns.

Null roles and texts count as empty. Turns with one number are ordered by role, then text, and
repeated rows are repeated turns. Rows without a conversation id form one conversation. An empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.common import arrow_map

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Strings with a meaning in the instruction template.
_CONTROL = r"</?s>|\[/?INST\]|\[/?ROLE\]|\[SEP\]"
_TO_ESCAPE = re.compile(rf"(\\*)({_CONTROL}|\Z)")
_ESCAPED = re.compile(rf"(\\+)({_CONTROL}|\Z)")
_MARKER = re.compile(rf"(?<!\\)(?:\\\\)*(?:({_CONTROL}))")
_PROBE = "probe"


def escape(text: str) -> str:
    """Puts a backslash before control strings and doubles those that stand there or end the text."""
    return _TO_ESCAPE.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def instruction_template(turns: list[Turn]) -> str:
    """A start mark, then users between ``[INST]`` marks, assistants up to ``</s>``, other roles named."""
    return "<s>" + further_turns(turns)


def further_turns(turns: list[Turn]) -> str:
    """What :func:`instruction_template` adds for turns that follow others."""
    out = []
    for role, text in turns:
        if role == "user":
            out.append(f"[INST] {escape(text)}[/INST]")
        elif role == "assistant":
            out.append(f" {escape(text)}</s>")
        else:
            out.append(f"[ROLE]{escape(role)}[SEP]{escape(text)}[/ROLE]")
    return "".join(out)


def read_back(formatted: str) -> list[Turn]:
    """The turns that :func:`instruction_template` rendered."""
    turns, role, start = [], "", 0
    for found in _MARKER.finditer(formatted):
        mark, content = found[1], formatted[start:found.start(1)]
        if mark == "[/INST]":
            turns.append(("user", unescape(content[1:])))
        elif mark == "</s>":
            turns.append(("assistant", unescape(content[1:])))
        elif mark == "[SEP]":
            role = unescape(content)
        elif mark == "[/ROLE]":
            turns.append((role, unescape(content)))
        start = found.end()
    return turns


def locate(render: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and each text's span in it, or None if the template rewrites history."""
    before, spans = "", []
    for i, (role, _) in enumerate(turns):
        after = render(turns[:i + 1])
        probed = render([*turns[:i], (role, _PROBE)])
        start = probed.rfind(_PROBE, len(before))
        tail = len(probed) - start - len(_PROBE)
        if start < 0 or not (after.startswith(before) and probed.startswith(before) and after[:start] == probed[:start]):
            return render(turns), None
        spans.append((start, len(after) - tail))
        before = after
    return before, spans


def format_conversations(conversations: DataFrame, template: Template = instruction_template,
                         trained_role: str = "assistant", part_turns: int = 64) -> DataFrame:
    """``conv_id``, ``part``, ``formatted``, ``loss_spans`` (start and end of each trained text in
    characters of the part) and ``rewrites_history`` (then there are no spans). Parts are in order of turns."""
    part = F.floor(F.col("turn") / part_turns).cast("long") if template is instruction_template else F.lit(0).cast("long")
    turns = conversations.select("conv_id", part.alias("part"), F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"), F.lit(False).alias("opens"), F.col("turn").cast("long").alias("turn"))
    # A row without a turn marks the part that opens its conversation; a null part comes before all others.
    first = turns.groupBy("conv_id").agg(F.min(F.struct("part")).alias("first"))
    marks = first.select("conv_id", "first.part", F.lit("").alias("role"), F.lit("").alias("text"), F.lit(True).alias("opens"),
                         F.lit(None).cast("long").alias("turn"))
    turns = turns.union(marks).repartition("conv_id", "part")
    turns = turns.sortWithinPartitions("conv_id", "part", F.desc("opens"), "turn", "role", "text")
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in _grouped(batches, 2, template, trained_role):
            columns = list(zip(*batch, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()),
                 pa.array(columns[3], spans), pa.array(columns[4], pa.bool_())],
                ["conv_id", "part", "formatted", "loss_spans", "rewrites_history"])

    return arrow_map(turns, run, "conv_id long, part long, formatted string, "
                                 "loss_spans array<struct<start: long, end: long>>, rewrites_history boolean")


def _grouped(batches, keys: int, template: Template, trained_role: str, at_once: int = 1000) -> Iterator[list[tuple]]:
    """Formatted parts from rows that are sorted by part."""
    out, current, turns, first = [], None, [], False

    def formatted():
        text, spans = locate(template if first else further_turns, turns)
        trained = [{"start": a, "end": b} for (role, _), (a, b) in zip(turns, spans or [], strict=False) if role == trained_role]
        return *current, text, trained, spans is None

    for batch in batches:
        for *key, role, text, opens, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != current:
                if turns:
                    out.append(formatted())
                current, turns, first = key, [], opens
                if len(out) >= at_once:
                    yield out
                    out = []
            if not opens:
                turns.append((role, text))
    if turns:
        out.append(formatted())
    if out:
        yield out


def digest(formatted: DataFrame) -> DataFrame:
    """One row per conversation with counts and checksums, all read back from the formatted text.

    ``turns_sha256`` covers each turn's role, newline, text and newline; ``loss_sha256`` the unescaped
    text under the loss spans, and ``loss_chars`` counts it; ``formatted_chars`` counts all output.
    """
    parts = formatted.select("conv_id", "part", "formatted", "loss_spans")
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches):
        started, current = False, None
        counts, all_turns, loss = [0, 0, 0], hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            out = []
            for conv, _, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if started and conv != current:
                    out.append((current, counts[0], all_turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))
                if not started or conv != current:
                    started, current = True, conv
                    counts, all_turns, loss = [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                turns = read_back(text)
                for role, said in turns:
                    all_turns.update(f"{role}\n{said}\n".encode())
                trained = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                loss.update(trained.encode())
                counts = [counts[0] + len(turns), counts[1] + len(trained), counts[2] + len(text)]
            if out:
                yield _rows(out, names, kinds)
        if started:
            yield _rows([(current, counts[0], all_turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])], names, kinds)

    return arrow_map(parts, run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")


def _rows(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
