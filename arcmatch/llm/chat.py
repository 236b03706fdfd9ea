r"""Format conversations as round-trip-validated training text, using only DataFrame functions.

The grammar is::

    conversation = turn*
    turn         = START role "\n" text END "\n"

Each turn is first rendered without escaping and parsed back. If the parser does not return exactly
that turn, the next escaping level is tried until the round trip succeeds. Content that does not
conflict with the template is therefore left unchanged.

A control string is escaped by inserting a backslash after its first character: ``<\|im_end|>``. If
the text already contains the escaped form, another backslash is added. In roles, a line break is
encoded as ``%0A`` and a percent sign as ``%25``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    instr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from arcmatch.llm.documents import cast_id, text_or_empty
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.ordered import with_preceding_sum

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters, plus any reserved strings that must not appear unescaped in content."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or {"\\", "\n"} & set(control)
                or first_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} could overlap with a control string or an escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn at the lowest escaping level that passes the round-trip check."""
        expected = array(_turn_struct(role, text))
        encoded_role = _replace_all(role, ("%", "%25"), ("\n", "%0A"))
        escape_levels = [
            (role, text),
            (self._escape(role, ""), self._escape(text, "")),
            (self._escape(encoded_role, r"\\*"), self._escape(text, r"\\*")),
        ]
        candidates = (self._frame(*level) for level in escape_levels)
        valid = (
            when(self.parse(candidate) == expected, candidate)
            for candidate in candidates
        )
        return coalesce(*valid, raise_error("a turn does not survive the round trip"))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped ``role`` and ``text``.

        Malformed segments become null elements.
        """
        control_pattern = "|".join(map(re.escape, self.controls))

        def parse_turn(segment: Column) -> Column:
            length = F.length(segment) - len(self.start) - len(self.end) - 1
            body = substring(segment, len(self.start) + 1, length)
            role = substring_index(body, "\n", 1)
            text = substr(body, instr(body, "\n") + 1)
            is_delimited = segment.startswith(self.start) & segment.endswith(
                self.end + "\n"
            )
            decoded_role = _replace_all(
                self._unescape(role), ("%0A", "\n"), ("%25", "%")
            )
            turn = _turn_struct(decoded_role, self._unescape(text))
            return when(
                is_delimited & body.contains("\n") & ~body.rlike(control_pattern), turn
            )

        segments = split(formatted, f"(?<={re.escape(self.end)}\n)")
        return transform(array_remove(segments, ""), parse_turn)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, unescaped and joined without a separator."""

        def extract_spans(content: Column) -> Column:
            texts = transform(
                spans, lambda s: substring(content, s.start + 1, s.length)
            )
            unescaped = transform(
                texts, lambda text: self._unescape(text.cast("string"))
            )
            return array_join(unescaped, "")

        # Wrap the text in an array so that it is cast to binary once rather than once per span.
        return transform(array(formatted.cast("binary")), extract_spans)[0]

    def _frame(self, role: Column, text: Column) -> Column:
        return concat(lit(self.start), role, lit("\n"), text, lit(self.end + "\n"))

    def _escape(self, content: Column, backslashes: str) -> Column:
        """Add a backslash to each control string whose existing escapes match ``backslashes``."""
        patterns = (
            f"{re.escape(c[0])}{backslashes}(?={re.escape(c[1:])})"
            for c in self.controls
        )
        return regexp_replace(content, "|".join(patterns), r"$0\\")

    def _unescape(self, content: Column) -> Column:
        patterns = (
            rf"(?<={re.escape(c[0])}\\)(?=\\*{re.escape(c[1:])})" for c in self.controls
        )
        return regexp_replace(content, rf"\\(?:{'|'.join(patterns)})", "")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    *,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render turns as rows of ``conv_id``, ``part``, ``parts``, ``formatted`` and ``loss_spans``.

    Each span holds the zero-based ``start`` and the ``length``, in UTF-8 bytes, of one text from
    ``trained_role``. Null roles and texts are treated as empty, and invalid UTF-8 is replaced with
    U+FFFD. Turns are sorted by turn number (nulls last), then by rendered text. Duplicate rows are
    all rendered. Rows with a null id form one conversation. Empty input returns no rows.

    Turns are rendered and validated map-side, and only concatenated after the shuffle. A
    conversation with up to ``turns_per_part`` turns produces one row with ``part`` 0, regardless of
    its turn numbers. A longer one is never aggregated in a single task: it is split into ``parts``
    rows of at most that many turns, which concatenate in order to the full conversation.
    """
    template = template or ChatTemplate()
    role, text = (
        make_valid_utf8(text_or_empty(name)) for name in (role_column, text_column)
    )
    df = turns.select(cast_id(id_column), cast_id(turn_column), role, text)
    df = df.toDF("conv_id", "turn", "role", "text")
    rendered_df = _render_and_split_turns(
        df, template.render(col("role"), col("text")), turns_per_part
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy(*_turn_sort_keys())
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_bytes = octet_length("rendered")
    tail_bytes = turn_bytes - octet_length(substring_index("rendered", "\n", 1)) - 1
    start = col("end") - tail_bytes
    length = tail_bytes - len(template.end.encode()) - 1
    is_trained_role = col("role") == trained_role
    span = when(is_trained_role, struct(start.alias("start"), length.alias("length")))
    sorted_turns = sort_array(collect_list(struct("end", "rendered")))
    return (
        rendered_df.withColumn(
            "end", F.sum(turn_bytes).over(running_window).cast("int")
        )
        .groupBy("conv_id", "part", "parts")
        .agg(
            array_join(sorted_turns.rendered, "").alias("formatted"),
            sort_array(collect_list(span)).alias("loss_spans"),
        )
    )


def _render_and_split_turns(
    df: DataFrame, render_expr: Column, turns_per_part: int
) -> DataFrame:
    """Return each turn's ``rendered`` text, ``part`` index and conversation's total ``parts``."""

    def render(turns_df: DataFrame) -> DataFrame:
        return turns_df.withColumn("rendered", render_expr).drop("text")

    df = df.withColumn("key", struct("conv_id"))
    counts_df = df.groupBy("key").agg(count("*").alias("turns"))
    long_convs = LookupTable(counts_df.filter(col("turns") > turns_per_part), ["key"])
    turn_cols = "conv_id", "turn", "role", "rendered"
    single_part_cols = expr("0L AS part"), expr("1L AS parts")
    if long_convs.table.isEmpty():
        return render(df).select(*turn_cols, *single_part_cols)

    # Materialize a unique id as a tiebreaker, so a range boundary can fall between duplicate turns.
    indexed_df = render(long_convs.join(df)).withColumn(
        "number", monotonically_increasing_id()
    )
    sort_keys = ["key", *_turn_sort_keys(), "number"]
    ranked_df = with_preceding_sum(materialize(indexed_df), sort_keys, lit(1), "rank")
    offsets_df = with_preceding_sum(
        long_convs.table, ["key"], col("turns"), "first"
    ).drop("turns")
    part = floor((col("rank") - col("first")) / turns_per_part)
    num_parts = ceil(col("turns") / turns_per_part)
    split_df = (
        LookupTable(offsets_df, ["key"])
        .join(ranked_df)
        .select(*turn_cols, part, num_parts)
    )
    return (
        render(long_convs.join(df, "left_anti"))
        .select(*turn_cols, *single_part_cols)
        .union(split_df)
    )


def _turn_sort_keys() -> list[Column]:
    return [asc_nulls_last("turn"), col("rendered")]


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
