r"""Chat template formatting and parsing for training data, using only native Spark expressions.

A conversation with one user turn and two assistant turns becomes:

    <s><|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>Hello<|im_next|>Yes?
    <|im_end|></s>

without the line break. A control string inside a role or text is escaped with a backslash after its
first character, as in `<\/s>`, even if it already has backslashes there. This prevents turn
injection, is reversible, and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import let, or_empty
from courtcast.operators.ordering import SlicedWindow

OPEN, CLOSE = "<s>", "</s>"
START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
NEXT = "<|im_next|>"
END = "<|im_end|>"
# The template's special tokens, plus two that many tokenizers reserve.
CONTROL_STRINGS = (OPEN, CLOSE, START, SEPARATOR, NEXT, END, "[INST]", "[/INST]")

LOSS_ROLE = "assistant"

_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    """Escape every control string in `text`."""
    escaped = F.regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")
    return F.when(text.contains("<") | text.contains("["), escaped).otherwise(text)


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    unescaped = F.regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def format_conversations(
    turns: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Format rows (`conv_id`, `turn`, `role`, `text`) as training examples, one per conversation.

    Returns `conv_id`, `part`, `formatted`, `n_messages` and `loss_spans`. Consecutive turns with
    the same role are merged into one message. The spans (0-based `start` and `length`, in UTF-8
    bytes) cover the assistant's text, excluding special tokens. Turn numbers are used only for
    ordering, and `part` is 0 by default.

    Each example is a single row, regardless of length. If a conversation may be too large for one
    task, set `turns_per_part` to split it into examples of at most that many turns.

    Null roles and texts are treated as empty. Null turn numbers sort first, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    """
    turn = F.struct(
        "turn", or_empty("role").alias("role"), or_empty("text").alias("text")
    )
    df = turns.select("conv_id", turn.alias("turn"))
    part = F.lit(0).cast("long")
    if turns_per_part is not None:
        df = SlicedWindow(["conv_id"], ["turn"]).number(df, "place")
        part = F.expr(f"(place - 1) DIV {int(turns_per_part)}")
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    grouped_df = df.groupBy("conv_id", part.alias("part")).agg(sorted_turns)
    escaped = F.transform(
        "turns", lambda turn: _make_turn(escape(turn.role), escape(turn.text))
    )
    return grouped_df.select(
        "conv_id", "part", F.inline(F.transform(F.array(escaped), _format_example))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into its original, unmerged turns (`role`, `text`)."""

    def parse_message(message: Column) -> Column:
        role = unescape(F.substring_index(message, SEPARATOR, 1))
        body = F.substring_index(F.substring_index(message, END, 1), SEPARATOR, -1)
        return F.transform(
            F.split(body, re.escape(NEXT)),
            lambda text: _make_turn(role, unescape(text)),
        )

    messages = F.filter(F.split(formatted, re.escape(START)), lambda _, i: i > 0)
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def slice_spans(data: Column) -> Column:
        slices = F.transform(
            loss_spans, lambda span: F.substring(data, span.start + 1, span.length)
        )
        return F.transform(
            slices, lambda span_bytes: unescape(span_bytes.cast("string"))
        )

    return let(formatted.cast("binary"), slice_spans)


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _format_example(turns: Column) -> Column:
    """Build an example from an array of escaped turns, starting a message at each role change."""

    def is_message_start(i: Column) -> Column:
        return ~F.get(turns, i).role.eqNullSafe(F.get(turns, i - 1).role)

    def format_message(first: Column, last: Column) -> Column:
        body = F.array_join(F.slice(turns, first + 1, last - first + 1).text, NEXT)
        return F.concat(
            F.lit(START), F.get(turns, first).role, F.lit(SEPARATOR), body, F.lit(END)
        )

    def count_bytes(turn: Column, i: Column) -> Column:
        """Count the bytes from the end of the previous turn's text to the end of this turn's."""
        prefix_len = F.when(i == 0, len(OPEN)).otherwise(len(END))
        header_len = (
            prefix_len + len(START) + F.octet_length(turn.role) + len(SEPARATOR)
        )
        return F.when(is_message_start(i), header_len).otherwise(
            len(NEXT)
        ) + F.octet_length(turn.text)

    def make_span(turn: Column, end: Column) -> Column:
        length = F.octet_length(turn.text)
        fields = (end - length).alias("start"), length.alias("length")
        return F.when(turn.role == LOSS_ROLE, F.struct(*fields))

    indices = F.sequence(F.lit(0), F.size(turns) - 1)
    starts = F.filter(indices, is_message_start)
    ends = F.filter(indices, lambda i: is_message_start(i + 1))
    messages = F.array_join(F.zip_with(starts, ends, format_message), "")
    spans = F.zip_with(
        turns, _prefix_sums(F.transform(turns, count_bytes), F.size(turns)), make_span
    )
    return F.struct(
        F.concat(F.lit(OPEN), messages, F.lit(CLOSE)).alias("formatted"),
        F.size(starts).alias("n_messages"),
        F.filter(spans, lambda span: span.isNotNull()).alias("loss_spans"),
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending would copy the array every time."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: F.coalesce(x + F.get(sums, i - stride), x)
        )

    exponents = F.sequence(F.lit(0), F.log2(count).cast("int"))
    return F.aggregate(
        F.transform(exponents, lambda n: F.pow(2, n).cast("int")), values, scan_step
    )
